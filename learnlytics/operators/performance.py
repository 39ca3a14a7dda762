"""Course-performance marts: raw log, per-student profiles and details, per-course summaries.

Each mart is one aggregate-and-join job. ``course_performance_etl`` refreshes all seven from
a watermark: the raw log mart by day partitions (with a lookback), the others as new snapshot
versions recomputed from the raw log mart and the source tables, and the watermark last.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.config import LEVEL_COURSE, LEVEL_MODULE, new_run_dir
from learnlytics.functions.columns import SECONDS_PER_DAY, full_name, utc_date
from learnlytics.operators.etl import WATERMARK_SCHEMA, _exists, read_watermark, write_watermark
from learnlytics.operators.grades import current_grades
from learnlytics.operators.roles import course_roles
from learnlytics.sources.tables import SCHEMAS, Tables

RAW_LOG_SCHEMA = T.StructType([*SCHEMAS["logstore"].fields, T.StructField("event_date", T.DateType())])

#: Repeated log ids are marked in ``2**ID_WORD_BITS`` words of 64 bits.
ID_WORD_BITS = 19
#: Days that a task writes to at once.
OPEN_DAYS = 40


def raw_log(log: DataFrame) -> DataFrame:
    """The log with each id once and its UTC ``event_date``.

    Ranges of date and id split a busy day over several tasks. Copies of a row share both, so they meet in one
    range and are dropped there, without another shuffle.
    """
    return (log.withColumn("event_date", utc_date("timecreated")).repartitionByRange("event_date", "id")
            .dropDuplicates(["event_date", "id"]))


def repeated_ids(log: DataFrame) -> DataFrame:
    """Ids that come more than once, NULL included, counted in blocks of 64 neighbouring ids instead of one by one.

    Of each block, ``any`` has a bit for every id and ``odd`` for those that come an odd number of times, so an id with a bit
    in ``any`` alone is repeated. If the block has more rows than that explains, some id comes three times or more, and all
    ids of the block are given.
    """
    bit = F.expr("shiftleft(1L, CAST(id & 63 AS INT))")
    blocks = log.groupBy(F.shiftright("id", 6).alias("block")).agg(
        F.count("*").alias("rows"), F.bit_or(bit).alias("any"), F.bit_xor(bit).alias("odd"))
    twice = F.col("any").bitwiseXOR(F.col("odd"))
    more = F.col("rows") > F.bit_count("odd") + 2 * F.bit_count(twice)
    found = blocks.select("block", F.when(more, F.col("any")).otherwise(twice).alias("bits")).filter("bits IS NULL OR bits != 0")
    return (found.select("block", "bits", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("place"))
            .filter("bits IS NULL OR getbit(bits, place) = 1").select((F.col("block") * 64 + F.col("place")).alias("id")))


def repeated_id_bits(log: DataFrame) -> DataFrame:
    """A bit for each hash of an id that comes more than once, 64 to a row: at most ``2**ID_WORD_BITS`` rows for any log."""
    repeated = repeated_ids(log).select(F.xxhash64("id").alias("hash"))
    return (repeated.groupBy(_id_word(F.col("hash")).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, CAST(hash & 63 AS INT))")).alias("bits")))


def _id_word(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - ID_WORD_BITS)


def write_raw_log(log: DataFrame, path: str) -> None:
    """Replaces the days present in ``log``.

    Only rows whose id may come again are shuffled, to drop copies. All others are written by the tasks that read them, with a
    file for each of their days; up to ``OPEN_DAYS`` files are open at once, so that whole rows need no sort.
    """
    marked = (log.withColumn("_hash", F.xxhash64("id")).withColumn("word", _id_word(F.col("_hash")))
              .join(F.broadcast(repeated_id_bits(log)), "word", "left"))
    again = F.coalesce(F.expr("getbit(bits, CAST(_hash & 63 AS INT))") == 1, F.lit(False))
    once = marked.filter(~again).select(*log.columns).withColumn("event_date", utc_date("timecreated"))
    rows = once.unionByName(raw_log(marked.filter(again).select(*log.columns)))
    conf, setting = log.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, max(int(before), OPEN_DAYS))
    try:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(path)
    finally:
        conf.set(setting, before)


def student_profile(account: DataFrame, role_assignment: DataFrame, context: DataFrame, log: DataFrame) -> DataFrame:
    """Per student: name, e-mail, number of courses held as a student, first and last event."""
    courses = course_roles(role_assignment, context, [5]).groupBy("userid").agg(
        F.countDistinct("courseid").alias("course_count"))
    events = log.filter(F.col("courseid") != 0).groupBy("userid").agg(
        F.min("timecreated").alias("first_event"), F.max("timecreated").alias("last_event"))
    acc = account.select(F.col("id").alias("userid"), full_name("firstname", "lastname").alias("full_name"), "email")
    return acc.join(courses, "userid").join(events, "userid", "left").select(
        "userid", "full_name", "email", F.col("course_count").cast("long"), "first_event", "last_event")


def student_quiz_detail(quiz_attempt: DataFrame) -> DataFrame:
    """Per student and quiz: attempts, best and latest finished grade, time on finished attempts."""
    a = quiz_attempt.filter(~F.col("preview"))
    fin = F.col("state") == "finished"
    return a.groupBy("userid", "quiz").agg(
        F.count("*").alias("attempts"),
        F.max(F.when(fin, F.col("sumgrades"))).alias("best_grade"),
        F.max_by(F.when(fin, F.col("sumgrades")), F.when(fin, F.struct("attempt", "id"))).alias("latest_grade"),
        F.coalesce(F.sum(F.when(fin, F.col("timefinish") - F.col("timestart"))), F.lit(0)).cast("long").alias("time_spent"))


def student_assignment_detail(log: DataFrame, course_module: DataFrame, grade: DataFrame) -> DataFrame:
    """Per student and assignment: latest submission, whether it was late, and the current grade."""
    assigns = course_module.filter(F.col("modname") == "assign").select(F.col("id").alias("assignment"), "duedate")
    subs = (log.filter((F.col("component") == "mod_assign") & (F.col("action") == "submitted"))
            .groupBy("userid", F.col("contextinstanceid").alias("assignment"))
            .agg(F.max("timecreated").alias("last_submitted")))
    g = (current_grades(grade, keep_null=True).select("userid", F.col("itemid").alias("assignment"),
                                                       F.col("finalgrade").alias("grade"))
         .join(assigns.select("assignment"), "assignment", "left_semi"))
    j = subs.join(g, ["userid", "assignment"], "full_outer").join(assigns, "assignment", "left")
    late = F.when(F.col("last_submitted").isNull(), F.lit(None).cast("boolean")).otherwise(
        (F.coalesce(F.col("duedate"), F.lit(0)) > 0) & (F.col("last_submitted") > F.col("duedate")))
    return j.select("userid", "assignment", "last_submitted", late.alias("late"), "grade")


def student_resource_access(log: DataFrame) -> DataFrame:
    """Per student and file resource: views and first and last access."""
    v = (log.filter((F.col("component") == "mod_resource") & (F.col("contextlevel") == LEVEL_MODULE)
                    & (F.col("action") == "viewed"))
         .select("id", "userid", "contextinstanceid", "timecreated").distinct())
    return v.groupBy("userid", F.col("contextinstanceid").alias("resource")).agg(
        F.count("*").alias("views"), F.min("timecreated").alias("first_access"), F.max("timecreated").alias("last_access"))


def course_summary(course: DataFrame, course_module: DataFrame, role_assignment: DataFrame, context: DataFrame,
                   grade: DataFrame) -> DataFrame:
    """Per course: activities, students, teachers and mean current grade as a percentage of the maximum."""
    acts = course_module.groupBy(F.col("course").alias("course_id")).agg(F.count("*").alias("activities"))
    roles = course_roles(role_assignment, context, [3, 4, 5]).withColumnRenamed("courseid", "course_id")
    people = roles.groupBy("course_id").agg(
        F.countDistinct(F.when(F.col("roleid") == 5, F.col("userid"))).alias("students"),
        F.countDistinct(F.when(F.col("roleid").isin(3, 4), F.col("userid"))).alias("teachers"))
    mods = course_module.select(F.col("id").alias("itemid"), F.col("course").alias("course_id"), "grademax")
    g = current_grades(grade).join(mods, "itemid")
    mean = g.groupBy("course_id").agg(
        F.avg(F.try_divide(F.col("finalgrade").cast("double"), F.col("grademax").cast("double")) * 100).alias("mean_grade"))
    out = course.select(F.col("id").alias("course_id")).join(acts, "course_id", "left") \
        .join(people, "course_id", "left").join(mean, "course_id", "left")
    return out.select("course_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("activities", "students", "teachers")],
                      "mean_grade")


def course_activity_summary(course_module: DataFrame, log: DataFrame, quiz_attempt: DataFrame, grade: DataFrame) -> DataFrame:
    """Per activity: distinct viewers, distinct submitters (not for quizzes), quiz attempts, graded users."""
    ev = log.filter((F.col("contextlevel") == LEVEL_MODULE) & F.col("action").isin("viewed", "submitted")) \
        .select(F.col("contextinstanceid").alias("id"), "userid", "action").distinct()
    counts = ev.groupBy("id").agg(F.count_if(F.col("action") == "viewed").alias("_acc"),
                                  F.count_if(F.col("action") == "submitted").alias("_sub"))
    att = quiz_attempt.filter(~F.col("preview")).groupBy(F.col("quiz").alias("id")).agg(F.count("*").alias("_att"))
    gr = current_grades(grade).groupBy(F.col("itemid").alias("id")).agg(F.countDistinct("userid").alias("_grd"))
    m = course_module.select("id", F.col("modname").alias("activity_type"), F.col("name").alias("activity_name"))
    j = m.join(counts, "id", "left").join(att, "id", "left").join(gr, "id", "left")
    quiz = F.col("activity_type") == "quiz"
    return j.select(
        "id", "activity_type", "activity_name",
        F.coalesce("_acc", F.lit(0)).cast("long").alias("accessed_count"),
        F.when(quiz, F.lit(0)).otherwise(F.coalesce("_sub", F.lit(0))).cast("long").alias("submission_count"),
        F.when(quiz, F.coalesce("_att", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("attempted_count"),
        F.coalesce("_grd", F.lit(0)).cast("long").alias("graded_count"))


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def raw_log_mart_job(spark: SparkSession, root: str) -> DataFrame:
    path = os.path.join(new_run_dir(spark, "raw-log"), "cp_raw_log")
    write_raw_log(Tables(spark, root).logstore, path)
    return spark.read.schema(RAW_LOG_SCHEMA).parquet(path).select("id", "eventname", "component", "action", "contextlevel",
                                           "contextinstanceid", "userid", "courseid", "timecreated", "event_date")


def student_profile_mart_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _write_and_read(spark, student_profile(t.account, t.role_assignment, t.context, t.logstore),
                           os.path.join(new_run_dir(spark, "student-profile"), "cp_student_profile"))


def student_quiz_detail_job(spark: SparkSession, root: str) -> DataFrame:
    return _write_and_read(spark, student_quiz_detail(Tables(spark, root).quiz_attempt),
                           os.path.join(new_run_dir(spark, "quiz-detail"), "cp_student_quiz_detail"))


def student_assignment_detail_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _write_and_read(spark, student_assignment_detail(t.logstore, t.course_module, t.grade),
                           os.path.join(new_run_dir(spark, "assignment-detail"), "cp_student_assignment_detail"))


def student_resource_access_job(spark: SparkSession, root: str) -> DataFrame:
    return _write_and_read(spark, student_resource_access(Tables(spark, root).logstore),
                           os.path.join(new_run_dir(spark, "resource-access"), "cp_student_resource_access"))


def course_summary_mart_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _write_and_read(spark, course_summary(t.course, t.course_module, t.role_assignment, t.context, t.grade),
                           os.path.join(new_run_dir(spark, "course-summary"), "cp_course_summary"))


def course_activity_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _write_and_read(spark, course_activity_summary(t.course_module, t.logstore, t.quiz_attempt, t.grade),
                           os.path.join(new_run_dir(spark, "activity-summary"), "cp_course_activity_summary"))


#: Folders of the marts that are derived from the raw log mart and the platform's tables.
DERIVED_MARTS = {"course_activity_summary": "cp_course_activity_summary", "student_profile_mart": "cp_student_profile",
                 "student_quiz_detail": "cp_student_quiz_detail", "student_assignment_detail": "cp_student_assignment_detail",
                 "student_resource_access": "cp_student_resource_access", "course_summary_mart": "cp_course_summary"}


def _raw_log_path(spark: SparkSession, warehouse: str, process: str) -> str:
    """The folder of the raw log mart; each watermark without a date starts a new one."""
    path, start = os.path.join(warehouse, "etl_watermarks"), 0
    if _exists(spark, path):
        rows = spark.read.schema(WATERMARK_SCHEMA).parquet(path).filter(
            (F.col("process_name") == process) & F.col("last_date").isNull())
        start = rows.agg(F.coalesce(F.max("run_seq"), F.lit(0))).first()[0]
    return os.path.join(warehouse, "cp_raw_log", f"v{start:06d}")


def clean_course_performance(spark: SparkSession, warehouse: str, process: str = "course_performance",
                             run_time: dt.datetime | None = None) -> DataFrame:
    """Makes the next run load everything anew, as a first run does; returns the emptied watermark.

    One appended watermark row does it, so a stop cannot leave the marts half cleaned. The files of
    earlier runs stay until the warehouse's owner removes them; no later run reads them.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    return write_watermark(spark, warehouse, process, None, None, run_time, read_watermark(spark, warehouse, process))


def course_performance_etl(spark: SparkSession, tables: Tables, warehouse: str, process: str = "course_performance",
                           lookback_days: int = 1, run_time: dt.datetime | None = None,
                           export_format: str | None = None) -> DataFrame:
    """One run of the course-performance ETL; returns the watermark row written at its end.

    The raw log mart gets the days from ``last_date - lookback_days`` on; the six derived
    marts are rebuilt from the raw log mart into a new version folder each run, and a run
    stopped before its watermark is redone in full by the next run. With ``export_format``
    ('csv' or 'json') each mart is also exported beside it.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    raw_path = _raw_log_path(spark, warehouse, process)
    wm = read_watermark(spark, warehouse, process)
    log = tables.logstore
    if wm is not None and wm["last_date"] is not None:
        start = wm["last_date"] - dt.timedelta(days=lookback_days)
        log = log.filter(F.col("timecreated") >= (start - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY)
    write_raw_log(log, raw_path)
    raw = spark.read.schema(RAW_LOG_SCHEMA).parquet(raw_path)
    seq = (wm["run_seq"] + 1) if wm is not None else 1
    version = os.path.join(warehouse, "cp_versions", f"v{seq:06d}")
    marts = {
        "cp_course_activity_summary": course_activity_summary(tables.course_module, raw, tables.quiz_attempt, tables.grade),
        "cp_student_profile": student_profile(tables.account, tables.role_assignment, tables.context, raw),
        "cp_student_quiz_detail": student_quiz_detail(tables.quiz_attempt),
        "cp_student_assignment_detail": student_assignment_detail(raw, tables.course_module, tables.grade),
        "cp_student_resource_access": student_resource_access(raw),
        "cp_course_summary": course_summary(tables.course, tables.course_module, tables.role_assignment,
                                            tables.context, tables.grade),
    }
    for name, df in marts.items():
        df.write.mode("overwrite").parquet(os.path.join(version, name))
        if export_format:
            back = spark.read.parquet(os.path.join(version, name))
            getattr(back.write.mode("overwrite").option("header", True), export_format)(
                os.path.join(version, "export", name))
    got = raw.agg(F.max("event_date").alias("d"), F.max("timecreated").alias("t")).collect()[0]
    return write_watermark(spark, warehouse, process, got["d"], got["t"], run_time, wm)


def course_performance_marts(spark: SparkSession, warehouse: str, process: str = "course_performance") -> dict[str, DataFrame]:
    """The seven marts as the last finished run left them; none before the first run and after a clean."""
    wm = read_watermark(spark, warehouse, process)
    if wm is None or wm["last_date"] is None:
        return {}
    version = os.path.join(warehouse, "cp_versions", f"v{wm['run_seq']:06d}")
    raw = spark.read.schema(RAW_LOG_SCHEMA).parquet(_raw_log_path(spark, warehouse, process))
    return {"raw_log_mart": raw} | {mart: spark.read.parquet(os.path.join(version, folder)) for mart, folder in DERIVED_MARTS.items()}


def course_performance_etl_job(spark: SparkSession, root: str, lookback_days: int = 1) -> DataFrame:
    """A first run, then an incremental rerun over the same sources."""
    wh = new_run_dir(spark, "course-performance")
    t = Tables(spark, root)
    course_performance_etl(spark, t, wh, lookback_days=lookback_days)
    return course_performance_etl(spark, t, wh, lookback_days=lookback_days)


# DuckDB statements of the same results.
_STUDENT_ROLES_SQL = """SELECT DISTINCT c.instanceid AS courseid, ra.userid, ra.roleid FROM role_assignment ra
      JOIN context c ON c.id = ra.contextid AND c.contextlevel = 50"""

RAW_LOG_MART_SQL = """
SELECT DISTINCT id, eventname, component, action, contextlevel, contextinstanceid, userid, courseid, timecreated,
  CAST(to_timestamp(floor(timecreated / 86400) * 86400) AS DATE) AS event_date FROM logstore
"""

STUDENT_PROFILE_MART_SQL = f"""
WITH r AS ({_STUDENT_ROLES_SQL}),
c AS (SELECT userid, count(DISTINCT courseid) AS course_count FROM r WHERE roleid = 5 GROUP BY userid),
e AS (SELECT userid, min(timecreated) AS first_event, max(timecreated) AS last_event FROM logstore WHERE courseid <> 0 GROUP BY userid)
SELECT a.id AS userid, trim(concat_ws(' ', trim(a.firstname), trim(a.lastname))) AS full_name, a.email,
  c.course_count, e.first_event, e.last_event
FROM account a JOIN c ON c.userid = a.id LEFT JOIN e ON e.userid = a.id
"""

STUDENT_QUIZ_DETAIL_SQL = """
WITH a AS (SELECT * FROM quiz_attempt WHERE NOT preview),
l AS (SELECT userid, quiz, sumgrades AS latest_grade FROM (
        SELECT *, row_number() OVER (PARTITION BY userid, quiz ORDER BY attempt DESC, id DESC) AS rn
        FROM a WHERE state = 'finished') WHERE rn = 1)
SELECT userid, quiz, count(*) AS attempts,
  max(sumgrades) FILTER (WHERE state = 'finished') AS best_grade,
  any_value(l.latest_grade) AS latest_grade,
  coalesce(sum(timefinish - timestart) FILTER (WHERE state = 'finished'), 0) AS time_spent
FROM a LEFT JOIN l USING (userid, quiz) GROUP BY userid, quiz
"""

STUDENT_ASSIGNMENT_DETAIL_SQL = """
WITH a AS (SELECT id, duedate FROM course_module WHERE modname = 'assign'),
s AS (SELECT userid, contextinstanceid AS assignment, max(timecreated) AS last_submitted FROM logstore
      WHERE component = 'mod_assign' AND action = 'submitted' GROUP BY ALL),
g AS (SELECT userid, itemid AS assignment, finalgrade AS grade FROM (
        SELECT *, row_number() OVER (PARTITION BY itemid, userid ORDER BY timemodified DESC, id DESC) AS rn FROM grade)
      WHERE rn = 1 AND itemid IN (SELECT id FROM a)),
k AS (SELECT userid, assignment FROM s UNION SELECT userid, assignment FROM g)
SELECT k.userid, k.assignment, s.last_submitted,
  CASE WHEN s.last_submitted IS NULL THEN NULL ELSE coalesce(a.duedate, 0) > 0 AND s.last_submitted > a.duedate END AS late,
  g.grade
FROM k LEFT JOIN s USING (userid, assignment) LEFT JOIN g USING (userid, assignment) LEFT JOIN a ON a.id = k.assignment
"""

STUDENT_RESOURCE_ACCESS_SQL = """
WITH v AS (SELECT DISTINCT id, userid, contextinstanceid, timecreated FROM logstore
           WHERE component = 'mod_resource' AND contextlevel = 70 AND action = 'viewed')
SELECT userid, contextinstanceid AS resource, count(*) AS views, min(timecreated) AS first_access, max(timecreated) AS last_access
FROM v GROUP BY ALL
"""

COURSE_SUMMARY_MART_SQL = f"""
WITH r AS ({_STUDENT_ROLES_SQL}),
p AS (SELECT courseid, count(DISTINCT userid) FILTER (WHERE roleid = 5) AS students,
        count(DISTINCT userid) FILTER (WHERE roleid IN (3, 4)) AS teachers FROM r GROUP BY courseid),
a AS (SELECT course, count(*) AS activities FROM course_module GROUP BY course),
g AS (SELECT itemid, userid, finalgrade FROM (
        SELECT *, row_number() OVER (PARTITION BY itemid, userid ORDER BY timemodified DESC, id DESC) AS rn FROM grade)
      WHERE rn = 1 AND finalgrade IS NOT NULL),
m AS (SELECT cm.course, avg(CASE WHEN cm.grademax <> 0 THEN CAST(g.finalgrade AS DOUBLE) / CAST(cm.grademax AS DOUBLE) * 100 END) AS mean_grade
      FROM g JOIN course_module cm ON cm.id = g.itemid GROUP BY cm.course)
SELECT c.id AS course_id, coalesce(a.activities, 0) AS activities, coalesce(p.students, 0) AS students,
  coalesce(p.teachers, 0) AS teachers, m.mean_grade
FROM course c LEFT JOIN a ON a.course = c.id LEFT JOIN p ON p.courseid = c.id LEFT JOIN m ON m.course = c.id
"""

COURSE_ACTIVITY_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT contextinstanceid AS id, userid, action FROM logstore
           WHERE contextlevel = 70 AND action IN ('viewed', 'submitted')),
c AS (SELECT id, count(*) FILTER (WHERE action = 'viewed') AS acc, count(*) FILTER (WHERE action = 'submitted') AS sub
      FROM e GROUP BY id),
t AS (SELECT quiz AS id, count(*) AS att FROM quiz_attempt WHERE NOT preview GROUP BY quiz),
g AS (SELECT itemid AS id, count(DISTINCT userid) AS grd FROM (
        SELECT *, row_number() OVER (PARTITION BY itemid, userid ORDER BY timemodified DESC, id DESC) AS rn FROM grade)
      WHERE rn = 1 AND finalgrade IS NOT NULL GROUP BY itemid)
SELECT m.id, m.modname AS activity_type, m.name AS activity_name, coalesce(c.acc, 0) AS accessed_count,
  CASE WHEN m.modname = 'quiz' THEN 0 ELSE coalesce(c.sub, 0) END AS submission_count,
  CASE WHEN m.modname = 'quiz' THEN coalesce(t.att, 0) ELSE 0 END AS attempted_count,
  coalesce(g.grd, 0) AS graded_count
FROM course_module m LEFT JOIN c ON c.id = m.id LEFT JOIN t ON t.id = m.id LEFT JOIN g ON g.id = m.id
"""
