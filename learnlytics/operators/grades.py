"""Grades and quizzes: current grades, pass states, letters, averages, distributions,
rankings, statistics and quiz-attempt measures.

The current grade of an (item, user) pair is its newest history row (greatest timemodified,
ties to the greater id), taken with a partial ``max`` over a struct rather than a window sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.operators.ranking import top_k_per_group
from learnlytics.operators.roles import course_roster
from learnlytics.operators.stats import central_tendency, dispersion, gaussian_density, pearson
from learnlytics.sources.tables import Tables

# Default letter boundaries, highest first: letter and the lowest percentage that earns it.
DEFAULT_LETTERS = (("A", 93), ("A-", 90), ("B+", 87), ("B", 83), ("B-", 80), ("C+", 77), ("C", 73),
                   ("C-", 70), ("D+", 67), ("D", 60), ("F", 0))


def current_grades(grade: DataFrame, keep_null: bool = False) -> DataFrame:
    """``(itemid, userid, finalgrade, rawgrademax, timemodified)`` of each pair's newest row."""
    g = grade.groupBy("itemid", "userid").agg(
        F.max(F.struct("timemodified", "id", "finalgrade", "rawgrademax")).alias("_g"))
    g = g.select("itemid", "userid", "_g.finalgrade", "_g.rawgrademax", "_g.timemodified")
    return g if keep_null else g.filter(F.col("finalgrade").isNotNull())


def grade_percent(precision: int = 38, scale: int = 10):
    return F.try_divide(F.col("finalgrade") * F.lit(100), F.col("rawgrademax")).cast(f"decimal({precision},{scale})")


def completion_by_grade(grade: DataFrame, course_module: DataFrame) -> DataFrame:
    """'passed' at or above the module's pass mark, 'failed' below it (exact decimals)."""
    mods = course_module.filter(F.col("gradepass") > 0).select(F.col("id").alias("itemid"), "gradepass")
    g = current_grades(grade).join(mods, "itemid")
    return g.select("itemid", "userid", "finalgrade",
                    F.when(F.col("finalgrade") >= F.col("gradepass"), "passed").otherwise("failed").alias("state"))


def completion_by_grade_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return completion_by_grade(t.grade, t.course_module)


def letter_grades(grade: DataFrame, boundaries=DEFAULT_LETTERS) -> DataFrame:
    """The letter of the greatest boundary at or below each current grade's percentage."""
    g = current_grades(grade).withColumn("percent", grade_percent())
    letter = None
    for name, low in sorted(boundaries, key=lambda b: -b[1]):
        cond = F.col("percent") >= F.lit(low).cast("decimal(38,10)")
        letter = F.when(cond, F.lit(name)) if letter is None else letter.when(cond, F.lit(name))
    return g.select("itemid", "userid", "percent", letter.alias("letter"))


def letter_grades_job(spark: SparkSession, root: str) -> DataFrame:
    return letter_grades(Tables(spark, root).grade)


def item_courses(course_module: DataFrame) -> DataFrame:
    return course_module.select(F.col("id").alias("itemid"), F.col("course").alias("courseid"))


def grade_averages(grade: DataFrame, course_module: DataFrame, account: DataFrame, role_assignment: DataFrame,
                   context: DataFrame, only_active: bool = True) -> DataFrame:
    """Mean current grade per item over the course's students; sum and count cover the same people."""
    students = course_roster(role_assignment, context, [5])
    if only_active:
        live = account.filter(~F.col("suspended") & ~F.col("deleted")).select(F.col("id").alias("userid"))
        students = students.join(live, "userid", "left_semi")
    items = grade.select("itemid").distinct()
    g = current_grades(grade).join(item_courses(course_module), "itemid").join(students, ["courseid", "userid"])
    agg = g.groupBy("itemid").agg(F.count("finalgrade").alias("graded"),
                                  F.avg(F.col("finalgrade").cast("double")).alias("average"))
    return items.join(agg, "itemid", "left").select(
        "itemid", F.coalesce("graded", F.lit(0)).cast("long").alias("graded"), "average")


def grade_averages_job(spark: SparkSession, root: str, only_active: bool = True) -> DataFrame:
    t = Tables(spark, root)
    return grade_averages(t.grade, t.course_module, t.account, t.role_assignment, t.context, only_active)


def score_distribution(grade: DataFrame, width: int = 10) -> DataFrame:
    """Students per percent band on each item; 100 falls in the top band, empty bands show 0."""
    top = 100 - width
    g = current_grades(grade).withColumn("_p", F.try_divide(F.col("finalgrade") * 100, F.col("rawgrademax")))
    band = F.least(F.greatest(F.floor(F.col("_p") / width) * width, F.lit(0)), F.lit(top)).cast("int")
    counts = g.filter(F.col("_p").isNotNull()).groupBy("itemid", band.alias("band_start")).agg(F.count("*").alias("_n"))
    grid = grade.select("itemid").distinct().select(
        "itemid", F.explode(F.sequence(F.lit(0), F.lit(top), F.lit(width))).alias("band_start"))
    return grid.join(counts, ["itemid", "band_start"], "left").select(
        "itemid", "band_start", F.coalesce("_n", F.lit(0)).cast("long").alias("students"))


def score_distribution_job(spark: SparkSession, root: str, width: int = 10) -> DataFrame:
    return score_distribution(Tables(spark, root).grade, width)


def top_results(grade: DataFrame, best: int = 3, worst: int = 3) -> DataFrame:
    """Highest and lowest current grades per item, equal grades ordered by lower user id first."""
    g = current_grades(grade).select("itemid", "userid", "finalgrade")
    hi = top_k_per_group(g, ["itemid"], [F.col("finalgrade").desc(), F.col("userid")], best,
                         salt_cols=["userid"]).withColumn("side", F.lit("best"))
    lo = top_k_per_group(g, ["itemid"], [F.col("finalgrade").asc(), F.col("userid")], worst,
                         salt_cols=["userid"]).withColumn("side", F.lit("worst"))
    return hi.unionByName(lo).select("itemid", "side", F.col("rank").cast("int"), "userid", "finalgrade")


def top_results_job(spark: SparkSession, root: str, best: int = 3, worst: int = 3) -> DataFrame:
    return top_results(Tables(spark, root).grade, best, worst)


def grade_statistics(grade: DataFrame) -> DataFrame:
    """Per item: n, mean, median, mode, deviations, variance and sum of squares of current grades."""
    g = current_grades(grade).select("itemid", F.col("finalgrade").cast("double").alias("x"))
    return central_tendency(g, ["itemid"], "x").join(dispersion(g, ["itemid"], "x"), "itemid").select(
        "itemid", "n", "mean", "median", "mode", "stddev_sample", "stddev_population", "variance_population",
        "sum_squares")


def grade_statistics_job(spark: SparkSession, root: str) -> DataFrame:
    return grade_statistics(Tables(spark, root).grade)


def grade_gaussian_density_job(spark: SparkSession, root: str) -> DataFrame:
    g = current_grades(Tables(spark, root).grade).select("itemid", "userid", F.col("finalgrade").cast("double").alias("x"))
    return gaussian_density(g, ["itemid"], "x").select("itemid", "userid", "density")


def finished_attempts(quiz_attempt: DataFrame) -> DataFrame:
    return quiz_attempt.filter(~F.col("preview") & (F.col("state") == "finished"))


def quiz_time_correlation(quiz_attempt: DataFrame) -> DataFrame:
    """Per quiz: Pearson correlation of time spent and score over finished attempts."""
    a = finished_attempts(quiz_attempt).select(
        "quiz", (F.col("timefinish") - F.col("timestart")).cast("double").alias("x"), F.col("sumgrades").alias("y"))
    a = a.filter(F.col("y").isNotNull())
    return a.groupBy("quiz").agg(F.count("*").alias("n"), pearson(F.col("x"), F.col("y")).alias("_r")) \
        .select("quiz", "n", F.when(F.col("n") >= 2, F.col("_r")).alias("r"))


def quiz_time_correlation_job(spark: SparkSession, root: str) -> DataFrame:
    return quiz_time_correlation(Tables(spark, root).quiz_attempt)


def question_statistics(quiz_attempt: DataFrame) -> DataFrame:
    """Facility, discrimination index and discriminative efficiency per quiz question.

    Over finished, non-preview attempts, with a missing mark read as 0. Discrimination is the
    correlation of the question's mark with the rest of the attempt; efficiency divides their
    covariance by the covariance of the two lists each sorted ascending. Exploded responses outnumber what
    Spark estimates from the table's size, so the joins ask for a merge join instead of a broadcast.
    """
    from pyspark.sql import Window
    a = finished_attempts(quiz_attempt).select("id", "quiz", F.explode("responses").alias("r"))
    r = a.select("id", "quiz", "r.questionid", F.coalesce("r.mark", F.lit(0.0)).alias("mark"), "r.maxmark")
    tot = r.groupBy("id").agg(F.sum("mark").alias("_total"))
    r = r.join(tot.hint("merge"), "id").withColumn("other", F.col("_total") - F.col("mark"))
    key = ["quiz", "questionid"]
    base = r.groupBy(*key).agg(
        F.count("*").alias("attempts"),
        (100 * F.avg(F.try_divide(F.col("mark"), F.col("maxmark")))).alias("facility"),
        (100 * pearson(F.col("mark"), F.col("other"))).alias("discrimination"),
        F.covar_pop("mark", "other").alias("_cov"))
    wm = Window.partitionBy(*key).orderBy("mark", "id")
    wo = Window.partitionBy(*key).orderBy("other", "id")
    ms = r.select(*key, F.row_number().over(wm).alias("_k"), F.col("mark").alias("_sm"))
    os_ = r.select(*key, F.row_number().over(wo).alias("_k"), F.col("other").alias("_so"))
    sorted_cov = ms.join(os_.hint("merge"), key + ["_k"]).groupBy(*key).agg(F.covar_pop("_sm", "_so").alias("_scov"))
    out = base.join(sorted_cov.hint("merge"), key)
    return out.select(*key, "attempts", "facility", "discrimination",
                      F.when(F.col("_scov") != 0, 100 * F.col("_cov") / F.col("_scov")).alias("efficiency"))


def question_statistics_job(spark: SparkSession, root: str) -> DataFrame:
    return question_statistics(Tables(spark, root).quiz_attempt)


def attempt_limits(quiz_attempt: DataFrame, course_module: DataFrame, allowed: int = 2,
                   timelimit: int = 3600) -> DataFrame:
    """Attempts used per student and quiz, whether they are used up, and an open attempt's deadline."""
    a = quiz_attempt.filter(~F.col("preview"))
    agg = a.groupBy("quiz", "userid").agg(
        F.count("*").alias("used"),
        F.max_by(F.when(F.col("state") == "inprogress", F.col("timestart")),
                 F.when(F.col("state") == "inprogress", F.struct("attempt", "id"))).alias("_open"))
    mods = course_module.select(F.col("id").alias("quiz"), "duedate")
    j = agg.join(mods, "quiz", "left")
    end = F.col("_open") + F.lit(timelimit)
    deadline = F.when(F.col("_open").isNotNull(),
                      F.when(F.coalesce(F.col("duedate"), F.lit(0)) > 0, F.least(end, F.col("duedate"))).otherwise(end))
    used_up = (F.lit(allowed) > 0) & (F.col("used") >= F.lit(allowed))
    return j.select("quiz", "userid", "used", used_up.alias("used_up"), deadline.cast("long").alias("deadline"))


def attempt_limits_job(spark: SparkSession, root: str, allowed: int = 2, timelimit: int = 3600) -> DataFrame:
    t = Tables(spark, root)
    return attempt_limits(t.quiz_attempt, t.course_module, allowed, timelimit)


# DuckDB statements of the same results.
CURRENT_GRADES_SQL = """
  SELECT itemid, userid, finalgrade, rawgrademax FROM (
    SELECT *, row_number() OVER (PARTITION BY itemid, userid ORDER BY timemodified DESC, id DESC) AS rn FROM grade)
  WHERE rn = 1
"""

COMPLETION_BY_GRADE_SQL = f"""
WITH g AS ({CURRENT_GRADES_SQL})
SELECT g.itemid, g.userid, g.finalgrade, CASE WHEN g.finalgrade >= m.gradepass THEN 'passed' ELSE 'failed' END AS state
FROM g JOIN course_module m ON m.id = g.itemid WHERE m.gradepass > 0 AND g.finalgrade IS NOT NULL
"""

LETTER_GRADES_SQL = f"""
WITH g AS ({CURRENT_GRADES_SQL}),
p AS (SELECT itemid, userid, CASE WHEN rawgrademax <> 0 THEN CAST(finalgrade AS DECIMAL(38,10)) * 100 / rawgrademax END AS percent
      FROM g WHERE finalgrade IS NOT NULL)
SELECT itemid, userid, percent, CASE WHEN percent >= 93 THEN 'A' WHEN percent >= 90 THEN 'A-' WHEN percent >= 87 THEN 'B+'
  WHEN percent >= 83 THEN 'B' WHEN percent >= 80 THEN 'B-' WHEN percent >= 77 THEN 'C+' WHEN percent >= 73 THEN 'C'
  WHEN percent >= 70 THEN 'C-' WHEN percent >= 67 THEN 'D+' WHEN percent >= 60 THEN 'D' WHEN percent >= 0 THEN 'F' END AS letter
FROM p
"""

GRADE_AVERAGES_SQL = f"""
WITH g AS ({CURRENT_GRADES_SQL}),
s AS (SELECT DISTINCT c.instanceid AS courseid, ra.userid FROM role_assignment ra
      JOIN context c ON c.id = ra.contextid AND c.contextlevel = 50 WHERE ra.roleid = 5),
a AS (SELECT g.itemid, count(g.finalgrade) AS graded, avg(CAST(g.finalgrade AS DOUBLE)) AS average
      FROM g JOIN course_module m ON m.id = g.itemid JOIN s ON s.courseid = m.course AND s.userid = g.userid
      JOIN account u ON u.id = g.userid AND NOT u.suspended AND NOT u.deleted
      WHERE g.finalgrade IS NOT NULL GROUP BY g.itemid)
SELECT i.itemid, coalesce(a.graded, 0) AS graded, a.average
FROM (SELECT DISTINCT itemid FROM grade) i LEFT JOIN a ON a.itemid = i.itemid
"""

SCORE_DISTRIBUTION_SQL = f"""
WITH g AS ({CURRENT_GRADES_SQL}),
p AS (SELECT itemid, CASE WHEN rawgrademax <> 0 THEN CAST(finalgrade AS DOUBLE) * 100 / CAST(rawgrademax AS DOUBLE) END AS pct
      FROM g WHERE finalgrade IS NOT NULL),
c AS (SELECT itemid, CAST(least(greatest(floor(pct / 10) * 10, 0), 90) AS INTEGER) AS band_start, count(*) AS n
      FROM p WHERE pct IS NOT NULL GROUP BY ALL),
grid AS (SELECT i.itemid, CAST(b.band_start AS INTEGER) AS band_start FROM (SELECT DISTINCT itemid FROM grade) i,
         (SELECT unnest(range(0, 91, 10)) AS band_start) b)
SELECT grid.itemid, grid.band_start, coalesce(c.n, 0) AS students
FROM grid LEFT JOIN c ON c.itemid = grid.itemid AND c.band_start = grid.band_start
"""

TOP_RESULTS_SQL = f"""
WITH g AS ({CURRENT_GRADES_SQL}),
r AS (SELECT itemid, userid, finalgrade,
        row_number() OVER (PARTITION BY itemid ORDER BY finalgrade DESC, userid) AS b,
        row_number() OVER (PARTITION BY itemid ORDER BY finalgrade ASC, userid) AS w
      FROM g WHERE finalgrade IS NOT NULL)
SELECT itemid, 'best' AS side, CAST(b AS INTEGER) AS rank, userid, finalgrade FROM r WHERE b <= 3
UNION ALL
SELECT itemid, 'worst', CAST(w AS INTEGER), userid, finalgrade FROM r WHERE w <= 3
"""

GRADE_STATISTICS_SQL = f"""
WITH g AS (SELECT itemid, CAST(finalgrade AS DOUBLE) AS x FROM ({CURRENT_GRADES_SQL}) WHERE finalgrade IS NOT NULL),
m AS (SELECT itemid, x, count(*) AS c FROM g GROUP BY ALL),
mo AS (SELECT itemid, arg_min(x, (-c, x)) AS mode FROM m GROUP BY itemid)
SELECT g.itemid, count(*) AS n, avg(x) AS mean, median(x) AS median, any_value(mo.mode) AS mode,
  stddev_samp(x) AS stddev_sample, stddev_pop(x) AS stddev_population, var_pop(x) AS variance_population,
  var_pop(x) * count(*) AS sum_squares
FROM g JOIN mo ON mo.itemid = g.itemid GROUP BY g.itemid
"""

GRADE_GAUSSIAN_DENSITY_SQL = f"""
WITH g AS (SELECT itemid, userid, CAST(finalgrade AS DOUBLE) AS x FROM ({CURRENT_GRADES_SQL}) WHERE finalgrade IS NOT NULL),
m AS (SELECT itemid, avg(x) AS mu, stddev_samp(x) AS s FROM g GROUP BY itemid)
SELECT g.itemid, g.userid, CASE WHEN m.s > 0 THEN exp(-pow(g.x - m.mu, 2) / (2 * pow(m.s, 2))) / (m.s * sqrt(2 * pi())) END AS density
FROM g JOIN m ON m.itemid = g.itemid
"""

QUIZ_TIME_CORRELATION_SQL = """
WITH a AS (SELECT quiz, CAST(timefinish - timestart AS DOUBLE) AS x, sumgrades AS y FROM quiz_attempt
           WHERE NOT preview AND state = 'finished' AND sumgrades IS NOT NULL)
SELECT quiz, count(*) AS n, CASE WHEN count(*) >= 2 AND stddev_pop(x) * stddev_pop(y) > 0
  THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS r
FROM a GROUP BY quiz
"""

QUESTION_STATISTICS_SQL = """
WITH a AS (SELECT id, quiz, unnest(responses) AS r FROM quiz_attempt WHERE NOT preview AND state = 'finished'),
q AS (SELECT id, quiz, r.questionid AS questionid, coalesce(r.mark, 0) AS mark, r.maxmark AS maxmark FROM a),
t AS (SELECT id, sum(mark) AS total FROM q GROUP BY id),
x AS (SELECT q.*, t.total - q.mark AS other FROM q JOIN t ON t.id = q.id),
s AS (SELECT quiz, questionid, row_number() OVER (PARTITION BY quiz, questionid ORDER BY mark, id) AS k, mark AS sm FROM x),
o AS (SELECT quiz, questionid, row_number() OVER (PARTITION BY quiz, questionid ORDER BY other, id) AS k, other AS so FROM x),
sc AS (SELECT s.quiz, s.questionid, covar_pop(sm, so) AS scov FROM s JOIN o USING (quiz, questionid, k) GROUP BY ALL),
b AS (SELECT quiz, questionid, count(*) AS attempts, 100 * avg(CASE WHEN maxmark <> 0 THEN mark / maxmark END) AS facility,
        CASE WHEN stddev_pop(mark) * stddev_pop(other) > 0 THEN 100 * covar_pop(mark, other) / (stddev_pop(mark) * stddev_pop(other)) END AS discrimination,
        covar_pop(mark, other) AS cov FROM x GROUP BY ALL)
SELECT b.quiz, b.questionid, attempts, facility, discrimination, CASE WHEN scov <> 0 THEN 100 * cov / scov END AS efficiency
FROM b JOIN sc USING (quiz, questionid)
"""

ATTEMPT_LIMITS_SQL = """
WITH a AS (SELECT * FROM quiz_attempt WHERE NOT preview),
u AS (SELECT quiz, userid, count(*) AS used FROM a GROUP BY ALL),
o AS (SELECT quiz, userid, arg_max(timestart, (attempt, id)) AS ts FROM a WHERE state = 'inprogress' GROUP BY ALL)
SELECT u.quiz, u.userid, u.used, u.used >= 2 AS used_up,
  CASE WHEN o.ts IS NULL THEN NULL WHEN coalesce(m.duedate, 0) > 0 THEN least(o.ts + 3600, m.duedate) ELSE o.ts + 3600 END AS deadline
FROM u LEFT JOIN o USING (quiz, userid) LEFT JOIN course_module m ON m.id = u.quiz
"""
