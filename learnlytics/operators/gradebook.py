"""The gradebook as a whole: course totals with ranks, its history of changes, and quiz grades worked out anew."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlytics.config import REPORT_AS_OF, ROLE_STUDENT, materialize, new_run_dir
from learnlytics.functions.columns import full_name
from learnlytics.operators.grades import current_grades
from learnlytics.operators.ordering import with_positions
from learnlytics.operators.roles import course_roster
from learnlytics.sources.tables import Tables

#: Decimal digits of a share that one step of its division gives. Two steps tell any two shares of sums below 10^10 apart.
STEP = 10 ** 15


def _exact_share():
    """(high, low): orders and equates total / maximum exactly, without rounding."""
    total = (F.col("total") * 100000).cast("decimal(20,0)")
    maximum = (F.col("maximum") * 100000).cast("decimal(20,0)")
    step = F.lit(STEP).cast("decimal(16,0)")
    high = F.floor((total * step - (total * step) % maximum) / maximum)
    rest = ((total * step) % maximum).cast("decimal(20,0)") * step
    return high.cast("decimal(38,0)"), F.floor((rest - rest % maximum) / maximum).cast("decimal(38,0)")


def _ranks(shares: DataFrame) -> DataFrame:
    """(course_id, high, low, rank): one more than the number of students of the course with a greater share.

    Equal shares are counted first, and a course is cut into bands of one percent, so that no task sorts a whole course.
    """
    counts = (shares.groupBy("course_id", "high", "low").agg(F.count("*").alias("n"))
              .withColumn("band", F.floor(F.col("high") / (STEP // 100))))
    above = Window.partitionBy("course_id", "band").orderBy(F.desc("high"), F.desc("low")).rowsBetween(Window.unboundedPreceding, -1)
    bands_above = Window.partitionBy("course_id").orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = counts.groupBy("course_id", "band").agg(F.sum("n").alias("n")).select("course_id", "band", F.sum("n").over(bands_above).alias("higher"))
    return (counts.withColumn("above", F.sum("n").over(above)).join(bands, ["course_id", "band"])
            .select("course_id", "high", "low", (F.coalesce("above", F.lit(0)) + F.coalesce("higher", F.lit(0)) + 1).cast("long").alias("rank")))


def course_totals(user_enrolment: DataFrame, role_assignment: DataFrame, context: DataFrame, course_module: DataFrame,
                  grade: DataFrame, only_active: bool = True) -> DataFrame:
    """Total, percentage and rank of each student over the graded activities of a course.

    Activities without a current grade don't enter, so nobody loses by work that isn't marked yet. Students without any
    grade are listed with 0 graded activities and no total.
    """
    enrolled = user_enrolment.filter(F.col("status") == 0) if only_active else user_enrolment
    students = course_roster(role_assignment, context, [ROLE_STUDENT]).join(enrolled.select("courseid", "userid"), ["courseid", "userid"], "left_semi")
    items = course_module.filter(F.col("grademax") > 0).select(F.col("id").alias("itemid"), F.col("course").alias("courseid"), "grademax")
    sums = (current_grades(grade).join(items, "itemid").groupBy("courseid", "userid")
            .agg(F.count("*").alias("graded"), F.sum("finalgrade").cast("decimal(20,5)").alias("total"),
                 F.sum("grademax").cast("decimal(20,5)").alias("maximum")))
    high, low = _exact_share()
    totals = materialize(students.join(sums, ["courseid", "userid"], "left").withColumnRenamed("courseid", "course_id")
                         .withColumn("high", high).withColumn("low", low))
    ranks = _ranks(totals.filter("total is not null"))
    return totals.join(ranks, ["course_id", "high", "low"], "left").select(
        "course_id", "userid", F.coalesce("graded", F.lit(0)).cast("long").alias("graded"), "total", "maximum",
        (100 * F.col("total").cast("double") / F.col("maximum").cast("double")).alias("percent"), "rank")


def course_totals_job(spark: SparkSession, root: str, only_active: bool = True) -> DataFrame:
    t = Tables(spark, root)
    return course_totals(t.user_enrolment, t.role_assignment, t.context, t.course_module, t.grade, only_active)


COURSE_TOTALS_SQL = """
WITH cur AS (SELECT itemid, userid, arg_max(finalgrade, (timemodified, id)) FILTER (WHERE true) AS g, max((timemodified, id)) AS k FROM grade GROUP BY ALL),
now AS (SELECT g.itemid, g.userid, g.finalgrade FROM grade g JOIN cur c ON g.itemid = c.itemid AND g.userid = c.userid AND (g.timemodified, g.id) = c.k
        WHERE g.finalgrade IS NOT NULL),
students AS (SELECT DISTINCT c.instanceid AS course_id, r.userid FROM role_assignment r JOIN context c ON c.id = r.contextid AND c.contextlevel = 50
             WHERE r.roleid = 5 AND EXISTS (SELECT 1 FROM user_enrolment e WHERE e.courseid = c.instanceid AND e.userid = r.userid AND e.status = 0)),
sums AS (SELECT s.course_id, s.userid, count(n.itemid) AS graded, CAST(sum(n.finalgrade) AS DECIMAL(18,5)) AS total,
                CAST(sum(m.grademax) FILTER (WHERE n.itemid IS NOT NULL) AS DECIMAL(18,5)) AS maximum
         FROM students s LEFT JOIN (now n JOIN course_module m ON m.id = n.itemid AND m.grademax > 0) ON m.course = s.course_id AND n.userid = s.userid
         GROUP BY ALL)
SELECT a.*, 100 * CAST(total AS DOUBLE) / CAST(maximum AS DOUBLE) AS percent,
       CASE WHEN total IS NOT NULL THEN 1 + (SELECT count(*) FROM sums b WHERE b.course_id = a.course_id AND b.total * a.maximum > a.total * b.maximum) END AS rank
FROM sums a
"""


def grade_changes(grade: DataFrame, account: DataFrame, start: int | None = None, end: int | None = None, revised_only: bool = True) -> DataFrame:
    """Entries of the grade history with the student's name and the grade before, for audits.

    ``start`` (inclusive) and ``end`` (exclusive) bound the time of the entries listed, not that of the grades they replaced.
    ``revised_only`` leaves out entries that repeat the grade before.
    """
    entries = grade.select("id", "itemid", "userid", "finalgrade", "timemodified").distinct()
    order = Window.partitionBy("itemid", "userid").orderBy("timemodified", "id")
    rows = entries.withColumn("grade_old", F.lag("finalgrade").over(order))
    if revised_only:
        rows = rows.filter(~F.col("grade_old").eqNullSafe(F.col("finalgrade")))
    if start is not None:
        rows = rows.filter(F.col("timemodified") >= start)
    if end is not None:
        rows = rows.filter(F.col("timemodified") < end)
    names = account.select(F.col("id").alias("userid"), full_name("firstname", "lastname").alias("student"))
    return rows.join(names, "userid", "left").select("id", "itemid", "userid", "student", "grade_old", F.col("finalgrade").alias("grade_new"), "timemodified")


def grade_changes_job(spark: SparkSession, root: str, start: int | None = None, end: int | None = None, revised_only: bool = True) -> DataFrame:
    t = Tables(spark, root)
    return grade_changes(t.grade, t.account, start, end, revised_only)


GRADE_CHANGES_SQL = """
WITH h AS (SELECT *, lag(finalgrade) OVER (PARTITION BY itemid, userid ORDER BY timemodified, id) AS grade_old
           FROM (SELECT DISTINCT id, itemid, userid, finalgrade, timemodified FROM grade))
SELECT h.id, h.itemid, h.userid, h.grade_old, h.finalgrade AS grade_new, h.timemodified,
       CASE WHEN a.id IS NOT NULL THEN trim(trim(coalesce(a.firstname, ''), ' ') || ' ' || trim(coalesce(a.lastname, ''), ' '), ' ') END AS student
FROM h LEFT JOIN account a ON a.id = h.userid WHERE h.grade_old IS DISTINCT FROM h.finalgrade
"""


def regraded_quizzes(quiz_attempt: DataFrame, course_module: DataFrame, grade: DataFrame, method: str = "highest") -> DataFrame:
    """Every student's quiz grade from the marks of the questions, and what it does to the gradebook.

    ``method`` takes the ``highest`` attempt, their ``average``, the ``first`` or the ``last``. Overridden grades are kept.
    Marks are added as decimals, so that a grade on the edge of rounding doesn't depend on their order.
    """
    def marks(field):
        return F.aggregate("responses", F.lit(0).cast("decimal(20,7)"),
                           lambda total, r: (total + F.coalesce(r[field].cast("decimal(14,7)"), F.lit(0))).cast("decimal(20,7)"))

    quizzes = course_module.filter("grademax is not null").select(F.col("id").alias("quiz"), "grademax")
    attempts = (quiz_attempt.filter((F.col("state") == "finished") & ~F.col("preview"))
                .select("quiz", "userid", "id", "attempt", marks("mark").alias("mark"), marks("maxmark").alias("maxmark")).distinct()
                .filter("maxmark > 0").join(quizzes, "quiz")
                .withColumn("grade", (F.col("mark") * F.col("grademax")).cast("decimal(24,12)") / F.col("maxmark").cast("decimal(14,7)")))
    chosen = {"highest": F.max("grade"), "average": F.avg(F.col("grade").cast("decimal(30,14)")),
              "first": F.max_by("grade", F.struct(-F.col("attempt"), "id")), "last": F.max_by("grade", F.struct("attempt", "id"))}[method]
    graded = attempts.groupBy("quiz", "userid").agg(F.round(chosen, 5).cast("decimal(10,5)").alias("new_grade"))
    newest = (grade.groupBy(F.col("itemid").alias("quiz"), "userid").agg(F.max(F.struct("timemodified", "id", "finalgrade", "overridden")).alias("g")))
    old = F.col("g.finalgrade")
    action = (F.when(F.col("g").isNull(), "added").when(F.col("g.overridden"), "kept")
              .when(old.eqNullSafe(F.col("new_grade")), "unchanged").otherwise("changed"))
    return graded.join(newest, ["quiz", "userid"], "left").select("quiz", "userid", old.alias("old_grade"), "new_grade", action.alias("action"))


def write_regraded(grade: DataFrame, regraded: DataFrame, course_module: DataFrame, path: str, now: int) -> None:
    """Writes the grade history with a new row for each added or changed grade; earlier rows stay as they are."""
    top = grade.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    maxima = course_module.select(F.col("id").alias("quiz"), F.col("grademax").alias("rawgrademax"))
    new = with_positions(regraded.filter(F.col("action").isin("added", "changed")), ["quiz", "userid"]).join(maxima, "quiz").select(
        (F.col("position") + top).alias("id"), F.col("quiz").alias("itemid"), "userid", F.col("new_grade").alias("finalgrade"), "rawgrademax",
        F.lit(now).cast("long").alias("timemodified"), F.lit(False).alias("overridden"))
    grade.select(new.columns).unionByName(new).write.parquet(path)


def regrade_quizzes_job(spark: SparkSession, root: str, method: str = "highest", now: int = REPORT_AS_OF) -> DataFrame:
    """Regrades all quizzes and writes the corrected grade history."""
    t = Tables(spark, root)
    regraded = materialize(regraded_quizzes(t.quiz_attempt, t.course_module, t.grade, method))
    write_regraded(t.grade, regraded, t.course_module, os.path.join(new_run_dir(spark, "regrade"), "grade"), now)
    return regraded
