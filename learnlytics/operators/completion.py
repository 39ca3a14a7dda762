"""Activity and course completion for every student and activity at once.

Log facts are reduced to one row per (module, user) before they meet the roster, and course
progress counts completed modules per (course, user) without building the roster-by-module grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlytics.config import LEVEL_MODULE
from learnlytics.operators.grades import current_grades
from learnlytics.operators.roles import course_roster
from learnlytics.sources.tables import Tables

SUBMISSION_TYPES = ("assign", "choice", "feedback", "survey")


def module_facts(log: DataFrame) -> DataFrame:
    """Per (module, user): whether they viewed it and whether they submitted or created in it."""
    m = log.filter((F.col("contextlevel") == LEVEL_MODULE) & F.col("action").isin("viewed", "submitted", "created"))
    return m.groupBy(F.col("contextinstanceid").alias("module_id"), "userid").agg(
        F.bool_or(F.col("action") == "viewed").alias("viewed"),
        F.bool_or(F.col("action").isin("submitted", "created")).alias("submitted"))


def module_roster(course_module: DataFrame, role_assignment: DataFrame, context: DataFrame) -> DataFrame:
    """Students of each module's course: ``(module_id, userid)``."""
    roster = course_roster(role_assignment, context, [5])
    mods = course_module.select(F.col("id").alias("module_id"), F.col("course").alias("courseid"))
    return mods.join(roster, "courseid").select("module_id", "userid")


def completion_by_submission(course_module: DataFrame, role_assignment: DataFrame, context: DataFrame,
                             log: DataFrame) -> DataFrame:
    """Complete when the student has a submission or response in the activity."""
    mods = course_module.filter(F.col("modname").isin(*SUBMISSION_TYPES) & (F.col("completion") == 2))
    pairs = module_roster(mods, role_assignment, context)
    facts = module_facts(log).filter("submitted").select("module_id", "userid", F.lit(True).alias("_s"))
    return pairs.join(facts, ["module_id", "userid"], "left").select(
        "module_id", "userid", F.coalesce("_s", F.lit(False)).alias("complete"))


def completion_by_submission_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return completion_by_submission(t.course_module, t.role_assignment, t.context, t.logstore)


def completion_by_count(course_module: DataFrame, role_assignment: DataFrame, context: DataFrame,
                        posts: DataFrame, required: int = 2) -> DataFrame:
    """Complete when the student's non-empty posts in the forum reach ``required``."""
    forums = course_module.filter(F.col("modname") == "forum")
    pairs = module_roster(forums, role_assignment, context).withColumnRenamed("module_id", "forum")
    counts = (posts.filter(F.col("message") != "").groupBy("forum", "userid").agg(F.count("*").alias("_n")))
    j = pairs.join(counts, ["forum", "userid"], "left").withColumn("posts", F.coalesce("_n", F.lit(0)).cast("long"))
    return j.select("forum", "userid", "posts", (F.col("posts") >= required).alias("complete"))


def completion_by_count_job(spark: SparkSession, root: str, required: int = 2) -> DataFrame:
    t = Tables(spark, root)
    return completion_by_count(t.course_module, t.role_assignment, t.context, t.forum_post, required)


def lesson_time(log: DataFrame) -> DataFrame:
    """Per (lesson, user): whether the end was reached and seconds spent, from start and end events.

    Each 'lesson_ended' event closes the latest earlier 'lesson_started' of the same user and lesson.
    """
    ev = log.filter((F.col("component") == "mod_lesson") & F.col("eventname").endswith("lesson_ended")
                    | (F.col("component") == "mod_lesson") & F.col("eventname").endswith("lesson_started"))
    ev = ev.select(F.col("contextinstanceid").alias("module_id"), "userid", "timecreated", "id",
                   F.col("eventname").endswith("lesson_ended").alias("_end")).distinct()
    w = Window.partitionBy("module_id", "userid").orderBy("timecreated", "id").rowsBetween(Window.unboundedPreceding, -1)
    ev = ev.withColumn("_start", F.last(F.when(~F.col("_end"), F.col("timecreated")), ignorenulls=True).over(w))
    spans = ev.filter(F.col("_end")).withColumn("_d", F.col("timecreated") - F.col("_start"))
    return ev.groupBy("module_id", "userid").agg(F.bool_or("_end").alias("reached_end")).join(
        spans.groupBy("module_id", "userid").agg(F.sum("_d").alias("time_spent")), ["module_id", "userid"], "left") \
        .withColumn("time_spent", F.coalesce("time_spent", F.lit(0)).cast("long"))


def completion_by_time(course_module: DataFrame, role_assignment: DataFrame, context: DataFrame, log: DataFrame,
                       required_minutes: int = 10, require_end: bool = True, require_time: bool = True,
                       combine: str = "and") -> DataFrame:
    """Complete when the end was reached and time spent is strictly above the requirement.

    Each enabled rule is combined with AND (default) or OR.
    """
    lessons = course_module.filter(F.col("modname") == "lesson")
    pairs = module_roster(lessons, role_assignment, context)
    j = pairs.join(lesson_time(log), ["module_id", "userid"], "left").select(
        "module_id", "userid", F.coalesce("reached_end", F.lit(False)).alias("reached_end"),
        F.coalesce("time_spent", F.lit(0)).cast("long").alias("time_spent"))
    rules = []
    if require_end:
        rules.append(F.col("reached_end"))
    if require_time:
        rules.append(F.col("time_spent") > required_minutes * 60)
    done = F.lit(False)
    if rules:
        done = rules[0]
        for r in rules[1:]:
            done = (done & r) if combine == "and" else (done | r)
    return j.withColumn("complete", done)


def completion_by_time_job(spark: SparkSession, root: str, required_minutes: int = 10) -> DataFrame:
    t = Tables(spark, root)
    return completion_by_time(t.course_module, t.role_assignment, t.context, t.logstore, required_minutes)


def course_progress(course: DataFrame, course_module: DataFrame, role_assignment: DataFrame, context: DataFrame,
                    log: DataFrame, grade: DataFrame, module_types=None) -> DataFrame:
    """Per student and completion-enabled course: tracked activities, completed ones, and the percentage.

    Graded activities with a pass mark complete at the pass mark; submission types on a
    submission or response; every other activity on a view.
    """
    courses = course.filter(F.col("enablecompletion")).select(F.col("id").alias("course_id"))
    tracked = course_module.filter(F.col("completion").isin(1, 2) & F.col("visible"))
    if module_types:
        tracked = tracked.filter(F.col("modname").isin(list(module_types)))
    tracked = tracked.select(F.col("id").alias("module_id"), F.col("course").alias("course_id"), "modname", "gradepass") \
        .join(courses, "course_id", "left_semi")
    per_course = tracked.groupBy("course_id").agg(F.count("*").alias("tracked"))
    facts = module_facts(log)
    grades = current_grades(grade).select(F.col("itemid").alias("module_id"), "userid", "finalgrade")
    cand = facts.join(grades, ["module_id", "userid"], "full_outer")
    m = tracked.join(cand, "module_id")
    done = (F.when(F.coalesce(F.col("gradepass"), F.lit(0)) > 0, F.coalesce(F.col("finalgrade") >= F.col("gradepass"), F.lit(False)))
            .when(F.col("modname").isin(*SUBMISSION_TYPES), F.coalesce(F.col("submitted"), F.lit(False)))
            .otherwise(F.coalesce(F.col("viewed"), F.lit(False))))
    completed = m.filter(done).groupBy("course_id", "userid").agg(F.count("*").alias("_done"))
    roster = course_roster(role_assignment, context, [5]).withColumnRenamed("courseid", "course_id") \
        .join(courses, "course_id", "left_semi")
    out = roster.join(per_course, "course_id", "left").join(completed, ["course_id", "userid"], "left")
    out = out.select("course_id", "userid", F.coalesce("tracked", F.lit(0)).cast("long").alias("tracked"),
                     F.coalesce("_done", F.lit(0)).cast("long").alias("completed"))
    return out.withColumn("percent", F.when(F.col("tracked") > 0, 100.0 * F.col("completed") / F.col("tracked")))


def course_progress_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return course_progress(t.course, t.course_module, t.role_assignment, t.context, t.logstore, t.grade)


def course_completion(criteria: DataFrame, students: DataFrame, log: DataFrame, grade: DataFrame, as_of: int,
                      aggregation: str = "all") -> DataFrame:
    """Per course and student, how many of the course's criteria are met, and whether that completes the course.

    ``criteria`` has ``(course_id, kind, module_id, modname, gradepass, time)``. A ``date`` is met from ``time`` on. An
    ``activity`` is met by a current grade at the pass mark if it has one, else by a submission or response if its type takes
    them, else by a view. ``aggregation`` is ``all`` or ``any``. ``students`` has ``(course_id, userid)``; courses without
    criteria have no rows. Only pairs of a student and a module with a trace in log or gradebook are built.
    """
    if aggregation not in ("all", "any"):
        raise ValueError(f"unknown aggregation {aggregation!r}")
    dated = F.count_if((F.col("kind") == "date") & (F.lit(as_of) >= F.col("time")))
    total = criteria.groupBy("course_id").agg(F.count("*").alias("criteria"), dated.alias("_dates"))
    activities = criteria.filter(F.col("kind") == "activity").select("course_id", "module_id", "modname", "gradepass")
    marks = current_grades(grade).select(F.col("itemid").alias("module_id"), "userid", "finalgrade")
    traces = module_facts(log).join(marks, ["module_id", "userid"], "full_outer").join(activities, "module_id")
    done = (F.when(F.col("gradepass") > 0, F.col("finalgrade") >= F.col("gradepass"))
            .when(F.col("modname").isin(*SUBMISSION_TYPES), F.col("submitted")).otherwise(F.col("viewed")))
    met = traces.filter(done).groupBy("course_id", "userid").agg(F.count("*").alias("_activities"))
    out = (students.select("course_id", "userid").distinct().join(total, "course_id").join(met, ["course_id", "userid"], "left")
           .withColumn("met", F.col("_dates") + F.coalesce("_activities", F.lit(0))))
    complete = F.col("met") == F.col("criteria") if aggregation == "all" else F.col("met") > 0
    return out.select("course_id", "userid", "criteria", "met", complete.alias("complete"))


# DuckDB statements of the same results.
STUDENTS_SQL = """SELECT DISTINCT c.instanceid AS courseid, ra.userid FROM role_assignment ra
      JOIN context c ON c.id = ra.contextid AND c.contextlevel = 50 WHERE ra.roleid = 5"""

COMPLETION_BY_SUBMISSION_SQL = f"""
WITH s AS ({STUDENTS_SQL})
SELECT m.id AS module_id, s.userid, EXISTS (SELECT 1 FROM logstore l WHERE l.contextlevel = 70
  AND l.contextinstanceid = m.id AND l.userid = s.userid AND l.action IN ('submitted', 'created')) AS complete
FROM course_module m JOIN s ON s.courseid = m.course
WHERE m.modname IN ('assign', 'choice', 'feedback', 'survey') AND m.completion = 2
"""

COMPLETION_BY_COUNT_SQL = f"""
WITH s AS ({STUDENTS_SQL}),
p AS (SELECT forum, userid, count(*) AS n FROM forum_post WHERE message <> '' GROUP BY ALL)
SELECT m.id AS forum, s.userid, coalesce(p.n, 0) AS posts, coalesce(p.n, 0) >= 2 AS complete
FROM course_module m JOIN s ON s.courseid = m.course LEFT JOIN p ON p.forum = m.id AND p.userid = s.userid
WHERE m.modname = 'forum'
"""

COURSE_PROGRESS_SQL = f"""
WITH s AS ({STUDENTS_SQL}),
c AS (SELECT id FROM course WHERE enablecompletion),
t AS (SELECT m.* FROM course_module m JOIN c ON c.id = m.course WHERE m.completion IN (1, 2) AND m.visible),
f AS (SELECT contextinstanceid AS module_id, userid, bool_or(action = 'viewed') AS viewed,
        bool_or(action IN ('submitted', 'created')) AS submitted
      FROM logstore WHERE contextlevel = 70 AND action IN ('viewed', 'submitted', 'created') GROUP BY ALL),
g AS (SELECT itemid AS module_id, userid, finalgrade FROM (
        SELECT *, row_number() OVER (PARTITION BY itemid, userid ORDER BY timemodified DESC, id DESC) AS rn FROM grade)
      WHERE rn = 1 AND finalgrade IS NOT NULL),
d AS (SELECT t.course AS course_id, s.userid, count(*) AS done FROM t JOIN s ON s.courseid = t.course
      LEFT JOIN f ON f.module_id = t.id AND f.userid = s.userid
      LEFT JOIN g ON g.module_id = t.id AND g.userid = s.userid
      WHERE CASE WHEN coalesce(t.gradepass, 0) > 0 THEN coalesce(g.finalgrade >= t.gradepass, false)
                 WHEN t.modname IN ('assign', 'choice', 'feedback', 'survey') THEN coalesce(f.submitted, false)
                 ELSE coalesce(f.viewed, false) END
      GROUP BY ALL),
n AS (SELECT course AS course_id, count(*) AS tracked FROM t GROUP BY ALL)
SELECT s.courseid AS course_id, s.userid, coalesce(n.tracked, 0) AS tracked, coalesce(d.done, 0) AS completed,
  CASE WHEN coalesce(n.tracked, 0) > 0 THEN 100.0 * coalesce(d.done, 0) / n.tracked END AS percent
FROM s JOIN c ON c.id = s.courseid LEFT JOIN n ON n.course_id = s.courseid
LEFT JOIN d ON d.course_id = s.courseid AND d.userid = s.userid
"""
