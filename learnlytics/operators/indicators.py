"""Indicators, targets and the feature matrix for at-risk prediction.

Log events are attached to analysis ranges by an equi-join on course with a range residual,
then reduced to one row per (course, user, module, range) before anything meets the roster.
Module-level sums are divided by the course's module count, so modules a student never
touched cost nothing and no roster-by-module grid is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.config import LEVEL_MODULE, SITE_COURSE_ID, materialize
from learnlytics.operators.roles import course_roles, course_roster
from learnlytics.operators.timesplit import assign_to_ranges, split_ranges
from learnlytics.sources.tables import Tables

# Deepest level of cognitive engagement each module type allows.
COGNITIVE_CEILINGS = {
    "assign": 5, "bigbluebuttonbn": 4, "book": 1, "chat": 4, "choice": 2, "data": 2, "feedback": 2, "folder": 1,
    "forum": 4, "glossary": 2, "imscp": 1, "label": 1, "lesson": 5, "lti": 3, "page": 1, "quiz": 5,
    "resource": 1, "scorm": 3, "survey": 2, "url": 1, "wiki": 2, "workshop": 5,
}
# Module types whose social breadth ceiling is 2; every other type has 1.
SOCIAL_TWO = ("assign", "chat", "choice", "feedback", "forum", "lesson", "lti", "quiz", "scorm", "workshop")
# Log rows that a task reduces to levels at a time, on average.
LEVEL_ROWS = 200_000


def _pm(cond):
    return F.when(cond, F.lit(1.0)).otherwise(F.lit(-1.0))


def indicator_course_setup(course: DataFrame, role_assignment: DataFrame, context: DataFrame) -> DataFrame:
    """Per course: +1/-1 for having a teacher, having a student, and completion being enabled."""
    roles = course_roles(role_assignment, context, [3, 4, 5]).groupBy("courseid").agg(
        F.bool_or(F.col("roleid").isin(3, 4)).alias("_t"), F.bool_or(F.col("roleid") == 5).alias("_s"))
    c = course.filter(F.col("id") != SITE_COURSE_ID).select(F.col("id").alias("courseid"), "enablecompletion")
    j = c.join(roles, "courseid", "left")
    return j.select(F.col("courseid").alias("course_id"), _pm(F.coalesce("_t", F.lit(False))).alias("no_teacher"),
                    _pm(F.coalesce("_s", F.lit(False))).alias("no_student"),
                    _pm(F.coalesce("enablecompletion", F.lit(False))).alias("completion_enabled"))


def indicator_course_setup_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return indicator_course_setup(t.course, t.role_assignment, t.context)


def indicator_user_profile(account: DataFrame) -> DataFrame:
    """Profile completeness from -1 to 1 (unconfirmed accounts get -1) and forum tracking as +1/-1."""
    score = (F.lit(-1.0) + F.when(F.coalesce("description", F.lit("")) != "", 1.0).otherwise(0.0)
             + F.when(F.col("picture") > 0, 1.0).otherwise(0.0))
    for c in ("institution", "department", "address", "city", "country"):
        score = score + F.when(F.coalesce(F.col(c), F.lit("")) != "", 0.2).otherwise(0.0)
    score = F.least(F.greatest(score, F.lit(-1.0)), F.lit(1.0))
    profile = F.when(~F.col("confirmed"), F.lit(-1.0)).otherwise(score)
    return account.select(F.col("id").alias("userid"), profile.alias("profile"),
                          _pm(F.coalesce("trackforums", F.lit(False))).alias("track_forums"))


def indicator_user_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return indicator_user_profile(Tables(spark, root).account)


def indicator_access_after_end(course: DataFrame, role_assignment: DataFrame, context: DataFrame,
                               log: DataFrame) -> DataFrame:
    """+1 when the student has any event in the course after its end, else -1 (ignores the range)."""
    c = course.filter(F.col("enddate") > 0).select(F.col("id").alias("courseid"), "enddate")
    roster = course_roster(role_assignment, context, [5]).join(c, "courseid")
    last = log.groupBy("courseid", "userid").agg(F.max("timecreated").alias("_last"))
    j = roster.join(last, ["courseid", "userid"], "left")
    return j.select(F.col("courseid").alias("course_id"), "userid",
                    _pm(F.coalesce(F.col("_last") > F.col("enddate"), F.lit(False))).alias("value"))


def indicator_access_after_end_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return indicator_access_after_end(t.course, t.role_assignment, t.context, t.logstore)


def module_levels(log: DataFrame, course_module: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per (course, user, module, range): the deepest cognitive and social level reached.

    Copies of a log row can only matter to whether there are two submissions, so no copies are removed: two
    submissions differ in the hash of their columns. Events are dealt to tasks by module, about ``LEVEL_ROWS`` to each, so
    that the groups a task holds in memory do not grow with the log, and reduced there before they are shuffled again.
    """
    mods = course_module.select(F.col("id").alias("contextinstanceid"), F.col("course").alias("course_id"), "modname")
    log = log.filter(F.col("contextlevel") == LEVEL_MODULE)
    tasks = log.count() // LEVEL_ROWS + 1
    ev = (log.select("id", "contextinstanceid", "userid", "timecreated", "crud", "target", "action", "component")
          .repartition(tasks, "contextinstanceid").join(mods.repartition(tasks, "contextinstanceid"), "contextinstanceid"))
    ev = assign_to_ranges(ev, ranges)
    write = F.col("crud").isin("c", "u")
    submission = F.when(F.col("action") == "submitted", F.xxhash64("id", "timecreated", "crud", "target", "component"))
    agg = ev.groupBy("course_id", "userid", F.col("contextinstanceid").alias("module_id"), "modname", "range_index").agg(
        F.bool_or(write).alias("_w"),
        F.bool_or((F.col("target") == "feedback") | (F.col("action") == "reviewed")).alias("_fb"),
        F.bool_or((F.col("component") == "mod_forum") & (F.col("action") == "created") & (F.col("target") == "post")).alias("_post"),
        (F.min(submission) != F.max(submission)).alias("_again"))
    cognitive = (F.when(F.col("_again"), 5).when(F.col("_post"), 4).when(F.col("_fb"), 3).when(F.col("_w"), 2).otherwise(1))
    social = F.when(F.col("_w"), 2).otherwise(1)
    return agg.select("course_id", "userid", "module_id", "modname", "range_index",
                      cognitive.alias("cognitive"), social.alias("social"))


def _ceiling_map(mapping: dict):
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def _depth_indicator(levels: DataFrame, roster_ranges: DataFrame, course_module: DataFrame, level_col: str,
                     ceilings: dict, other_types: int | None = None) -> DataFrame:
    """``other_types`` is the ceiling of the module types without one; if it is None, they are left out."""
    ceil = F.coalesce(F.try_element_at(_ceiling_map(ceilings), F.col("modname")), F.lit(other_types))
    contrib = levels.withColumn("_c", ceil).filter(F.col("_c").isNotNull()).groupBy("course_id", "userid", "range_index") \
        .agg(F.sum(F.least(F.col(level_col), F.col("_c")) / F.col("_c")).alias("_sum"))
    n_mods = course_module.withColumn("_c", ceil) \
        .filter(F.col("_c").isNotNull()).groupBy(F.col("course").alias("course_id")).agg(F.count("*").alias("_n"))
    j = roster_ranges.join(n_mods, "course_id", "left").join(contrib, ["course_id", "userid", "range_index"], "left")
    value = F.when(F.coalesce(F.col("_n"), F.lit(0)) > 0, 2 * F.coalesce(F.col("_sum"), F.lit(0.0)) / F.col("_n") - 1)
    return j.select("course_id", "userid", F.col("range_index").cast("int"), value.alias("value"))


def student_ranges(course: DataFrame, role_assignment: DataFrame, context: DataFrame,
                   method: str = "quarters_accum") -> tuple[DataFrame, DataFrame]:
    ranges = split_ranges(course, method)
    roster = course_roster(role_assignment, context, [5]).withColumnRenamed("courseid", "course_id")
    return ranges, roster.join(ranges.select("course_id", "range_index"), "course_id")


def indicator_depths(t: Tables, method: str = "quarters_accum"):
    ranges, rr = student_ranges(t.course, t.role_assignment, t.context, method)
    levels = module_levels(t.logstore, t.course_module, ranges)
    return (_depth_indicator(levels, rr, t.course_module, "cognitive", COGNITIVE_CEILINGS),
            _depth_indicator(levels, rr, t.course_module, "social", dict.fromkeys(SOCIAL_TWO, 2), other_types=1))


def indicator_cognitive_depth_job(spark: SparkSession, root: str) -> DataFrame:
    return indicator_depths(Tables(spark, root))[0]


def indicator_social_breadth_job(spark: SparkSession, root: str) -> DataFrame:
    return indicator_depths(Tables(spark, root))[1]


def target_no_access(course: DataFrame, role_assignment: DataFrame, context: DataFrame, log: DataFrame,
                     wait: int = 7 * 86400) -> DataFrame:
    """1 for students with no event in the course during ``(start, start + wait]``, else 0."""
    c = course.filter(F.col("startdate") > 0).select(F.col("id").alias("courseid"), "startdate")
    roster = course_roster(role_assignment, context, [5]).join(c, "courseid")
    ev = log.select("courseid", "userid", "timecreated").join(c, "courseid").filter(
        (F.col("timecreated") > F.col("startdate")) & (F.col("timecreated") <= F.col("startdate") + wait)) \
        .select("courseid", "userid").distinct().withColumn("_seen", F.lit(True))
    j = roster.join(ev, ["courseid", "userid"], "left")
    return j.select(F.col("courseid").alias("course_id"), "userid",
                    F.when(F.col("_seen"), 0).otherwise(1).cast("int").alias("label"))


def target_no_access_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return target_no_access(t.course, t.role_assignment, t.context, t.logstore)


def target_no_teaching(setup: DataFrame) -> DataFrame:
    """1 when the course has no teacher or no student."""
    return setup.select("course_id", F.when((F.col("no_teacher") == -1) | (F.col("no_student") == -1), 1)
                        .otherwise(0).cast("int").alias("label"))


def target_no_teaching_job(spark: SparkSession, root: str) -> DataFrame:
    return target_no_teaching(indicator_course_setup_job(spark, root))


FEATURE_NAMES = ("cognitive_depth", "social_breadth", "profile", "track_forums", "no_teacher", "no_student",
                 "completion_enabled")


def feature_matrix(t: Tables, method: str = "quarters_accum") -> DataFrame:
    """One row per student sample and range: the indicator vector and the no-access label."""
    cog, soc = indicator_depths(t, method)
    prof = indicator_user_profile(t.account)
    setup = indicator_course_setup(t.course, t.role_assignment, t.context)
    label = target_no_access(t.course, t.role_assignment, t.context, t.logstore)
    keys = ["course_id", "userid", "range_index"]
    j = (cog.withColumnRenamed("value", "_cog").join(soc.withColumnRenamed("value", "_soc"), keys)
         .join(prof, "userid", "left").join(setup, "course_id", "left").join(label, ["course_id", "userid"], "left"))
    feats = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in
                      ("_cog", "_soc", "profile", "track_forums", "no_teacher", "no_student", "completion_enabled")])
    return j.select(F.concat_ws("-", F.col("userid").cast("string"), F.col("course_id").cast("string")).alias("sample_id"),
                    "course_id", "userid", "range_index", feats.alias("features"),
                    F.coalesce("label", F.lit(0)).cast("int").alias("label"))


def stored_feature_matrix(t: Tables, method: str = "quarters_accum") -> DataFrame:
    """The feature matrix computed once into the shared checkpoint folder, for jobs that read it
    more than once (model fits, metrics, exports)."""
    return materialize(feature_matrix(t, method))


def feature_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return feature_matrix(Tables(spark, root))


# DuckDB statements of the same results.
_ROSTER_SQL = """SELECT DISTINCT c.instanceid AS course_id, ra.userid FROM role_assignment ra
      JOIN context c ON c.id = ra.contextid AND c.contextlevel = 50 WHERE ra.roleid = 5"""

INDICATOR_COURSE_SETUP_SQL = """
WITH r AS (SELECT DISTINCT c.instanceid AS course_id, ra.roleid FROM role_assignment ra
           JOIN context c ON c.id = ra.contextid AND c.contextlevel = 50)
SELECT id AS course_id,
  CASE WHEN EXISTS (SELECT 1 FROM r WHERE r.course_id = course.id AND r.roleid IN (3, 4)) THEN 1.0 ELSE -1.0 END AS no_teacher,
  CASE WHEN EXISTS (SELECT 1 FROM r WHERE r.course_id = course.id AND r.roleid = 5) THEN 1.0 ELSE -1.0 END AS no_student,
  CASE WHEN enablecompletion THEN 1.0 ELSE -1.0 END AS completion_enabled
FROM course WHERE id <> 1
"""

INDICATOR_USER_PROFILE_SQL = """
SELECT id AS userid, CASE WHEN NOT confirmed THEN -1.0 ELSE least(greatest(-1.0
  + CASE WHEN coalesce(description, '') <> '' THEN 1.0 ELSE 0.0 END
  + CASE WHEN picture > 0 THEN 1.0 ELSE 0.0 END
  + CASE WHEN coalesce(institution, '') <> '' THEN 0.2 ELSE 0.0 END + CASE WHEN coalesce(department, '') <> '' THEN 0.2 ELSE 0.0 END
  + CASE WHEN coalesce(address, '') <> '' THEN 0.2 ELSE 0.0 END + CASE WHEN coalesce(city, '') <> '' THEN 0.2 ELSE 0.0 END
  + CASE WHEN coalesce(country, '') <> '' THEN 0.2 ELSE 0.0 END, -1.0), 1.0) END AS profile,
  CASE WHEN trackforums THEN 1.0 ELSE -1.0 END AS track_forums
FROM account
"""

INDICATOR_ACCESS_AFTER_END_SQL = f"""
WITH s AS ({_ROSTER_SQL})
SELECT s.course_id, s.userid, CASE WHEN EXISTS (SELECT 1 FROM logstore l WHERE l.courseid = s.course_id
  AND l.userid = s.userid AND l.timecreated > c.enddate) THEN 1.0 ELSE -1.0 END AS value
FROM s JOIN course c ON c.id = s.course_id WHERE c.enddate > 0
"""

TARGET_NO_ACCESS_SQL = f"""
WITH s AS ({_ROSTER_SQL})
SELECT s.course_id, s.userid, CASE WHEN EXISTS (SELECT 1 FROM logstore l WHERE l.courseid = s.course_id
  AND l.userid = s.userid AND l.timecreated > c.startdate AND l.timecreated <= c.startdate + 604800) THEN 0 ELSE 1 END AS label
FROM s JOIN course c ON c.id = s.course_id WHERE c.startdate > 0
"""

TARGET_NO_TEACHING_SQL = """
WITH r AS (SELECT DISTINCT c.instanceid AS course_id, ra.roleid FROM role_assignment ra
           JOIN context c ON c.id = ra.contextid AND c.contextlevel = 50)
SELECT id AS course_id, CASE WHEN EXISTS (SELECT 1 FROM r WHERE r.course_id = course.id AND r.roleid IN (3, 4))
  AND EXISTS (SELECT 1 FROM r WHERE r.course_id = course.id AND r.roleid = 5) THEN 0 ELSE 1 END AS label
FROM course WHERE id <> 1
"""


def _depth_sql(levels_case: str, ceilings: dict, other_types: str = "NULL") -> str:
    ceil = "CASE m.modname " + " ".join(f"WHEN '{k}' THEN {v}" for k, v in ceilings.items()) + f" ELSE {other_types} END"
    return f"""
WITH c AS (SELECT id AS course_id, startdate, enddate, CAST(enddate - startdate AS DOUBLE) AS d FROM course
           WHERE id <> 1 AND startdate > 0 AND enddate > startdate),
r AS (SELECT course_id, CAST(i AS INTEGER) AS range_index, startdate AS range_start,
        CASE WHEN i = 3 THEN enddate ELSE startdate + CAST(floor(d / 4 * (i + 1)) AS BIGINT) END AS range_end
      FROM (SELECT *, unnest(range(0, 4)) AS i FROM c)),
s AS ({_ROSTER_SQL}),
m AS (SELECT id, course, modname, {ceil.replace('m.modname', 'modname')} AS ceil FROM course_module),
n AS (SELECT course, count(*) AS n FROM m WHERE ceil IS NOT NULL GROUP BY course),
e AS (SELECT DISTINCT l.id, l.contextinstanceid, l.userid, l.timecreated, l.crud, l.target, l.action, l.component
      FROM logstore l WHERE l.contextlevel = 70),
x AS (SELECT m.course AS course_id, e.userid, m.id AS module_id, m.ceil, r.range_index,
        bool_or(e.crud IN ('c', 'u')) AS w, bool_or(e.target = 'feedback' OR e.action = 'reviewed') AS fb,
        bool_or(e.component = 'mod_forum' AND e.action = 'created' AND e.target = 'post') AS post,
        count(*) FILTER (WHERE e.action = 'submitted') AS subs
      FROM e JOIN m ON m.id = e.contextinstanceid JOIN r ON r.course_id = m.course
        AND e.timecreated > r.range_start AND e.timecreated <= r.range_end
      WHERE m.ceil IS NOT NULL GROUP BY ALL),
v AS (SELECT course_id, userid, range_index, sum(least({levels_case}, ceil) / ceil) AS total FROM x GROUP BY ALL)
SELECT s.course_id, s.userid, r.range_index,
  CASE WHEN coalesce(n.n, 0) > 0 THEN 2 * coalesce(v.total, 0) / n.n - 1 END AS value
FROM s JOIN r ON r.course_id = s.course_id LEFT JOIN n ON n.course = s.course_id
LEFT JOIN v ON v.course_id = s.course_id AND v.userid = s.userid AND v.range_index = r.range_index
"""


INDICATOR_COGNITIVE_DEPTH_SQL = _depth_sql(
    "CASE WHEN subs >= 2 THEN 5 WHEN post THEN 4 WHEN fb THEN 3 WHEN w THEN 2 ELSE 1 END", COGNITIVE_CEILINGS)
INDICATOR_SOCIAL_BREADTH_SQL = _depth_sql(
    "CASE WHEN w THEN 2 ELSE 1 END", dict.fromkeys(SOCIAL_TWO, 2), "1")
