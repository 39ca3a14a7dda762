"""Data upkeep: orphans, key checks, change scans, retention, erasure and clean-up candidates.

Jobs that rewrite a table write a new copy under the run folder and return it read back,
so the source is never overwritten while it is being read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.config import REPORT_AS_OF, new_run_dir
from learnlytics.operators.ordering import with_positions
from learnlytics.operators.roles import course_roster
from learnlytics.sources.tables import Tables


def find_orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str = "id",
                 relation: str | None = None, child_id: str = "id", exempt=None) -> DataFrame:
    """Child rows whose parent is missing, as ``(relation, child_id, missing_key)``.

    Written as an anti join, so a NULL child key is an orphan (unlike ``NOT IN``).
    ``exempt`` lists key values that need no parent, such as 0 for "none".
    """
    c = child.select(F.col(child_id).alias("child_id"), F.col(child_key).alias("missing_key"))
    if exempt:
        c = c.filter(F.col("missing_key").isNull() | ~F.col("missing_key").isin(list(exempt)))
    p = parent.select(F.col(parent_key).alias("_pk")).distinct()
    out = c.join(p, c["missing_key"] == p["_pk"], "left_anti")
    return out.select(F.lit(relation or f"{child_key}").alias("relation"), "child_id", "missing_key")


def find_orphans_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return (find_orphans(t.course, t.course_category, "category", relation="course.category", exempt=[0])
            .unionByName(find_orphans(t.role_assignment, t.context, "contextid", relation="role_assignment.contextid"))
            .unionByName(find_orphans(t.course_module, t.course, "course", relation="course_module.course")))


PAYLOAD_FIELDS = ("quizid", "forumid", "discussionid", "submitterid")


def event_payload(log: DataFrame, fields=PAYLOAD_FIELDS) -> DataFrame:
    """Integer members of each event's JSON payload, one row per event id, and the payload kind."""
    v = log.select("id", "other").dropDuplicates(["id"]).withColumn("_v", F.expr("try_parse_json(other)"))
    is_obj = F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False))
    kind = (F.when(is_obj, "json")
            .when(F.col("other").isNull() | (F.trim(F.col("other")) == "null"), "null")
            .otherwise("legacy"))
    cols = [F.when(is_obj & (F.expr(f"schema_of_variant(try_variant_get(_v, '$.{f}', 'variant'))") == "BIGINT"),
                   F.expr(f"try_variant_get(_v, '$.{f}', 'bigint')")).alias(f) for f in fields]
    return v.select("id", kind.alias("payload_kind"), *cols)


def event_payload_fields_job(spark: SparkSession, root: str) -> DataFrame:
    return event_payload(Tables(spark, root).logstore)


def overdue_assignments(course_module: DataFrame, role_assignment: DataFrame, context: DataFrame,
                        log: DataFrame, as_of: int) -> DataFrame:
    """Students of each assignment past its due date who had not submitted by then."""
    mods = (course_module.filter((F.col("modname") == "assign") & (F.col("duedate") > 0) & (F.col("duedate") < as_of))
            .select(F.col("id").alias("module_id"), F.col("course").alias("courseid"), "duedate"))
    roster = course_roster(role_assignment, context, [5])
    due = mods.join(roster, "courseid")
    subs = (log.filter((F.col("component") == "mod_assign") & (F.col("action") == "submitted"))
            .select(F.col("contextinstanceid").alias("module_id"), "userid", "timecreated")
            .groupBy("module_id", "userid").agg(F.min("timecreated").alias("_first")))
    late = due.join(subs, ["module_id", "userid"], "left")
    return late.filter(F.col("_first").isNull() | (F.col("_first") > F.col("duedate"))) \
        .select("module_id", "userid", "duedate")


def overdue_assignments_job(spark: SparkSession, root: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    t = Tables(spark, root)
    return overdue_assignments(t.course_module, t.role_assignment, t.context, t.logstore, as_of)


def scan_modified_since(df: DataFrame, ts_col: str, since: int, key: str = "id", course_col: str = "course") -> DataFrame:
    """Rows changed at or after ``since`` (inclusive), rows without a course left out, numbered oldest first."""
    rows = df.filter((F.col(ts_col) >= since) & (F.col(course_col) != 0))
    return with_positions(rows, [ts_col, key])


# Default change-scan start: 2024-04-01 00:00:00 UTC.
DEFAULT_SINCE = 1711929600


def scan_modified_since_job(spark: SparkSession, root: str, since: int = DEFAULT_SINCE) -> DataFrame:
    out = scan_modified_since(Tables(spark, root).course_module, "timeadded", since)
    return out.select("position", "id", "course", "modname", "timeadded")


def _key_text(cols):
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def check_keys(df: DataFrame, table_name: str, primary=None, unique=(), not_null=()) -> DataFrame:
    """Primary-key, uniqueness and not-null violations as rows.

    A key value held by more than one row is one violation with its row count; NULL keys count
    as values for the primary key only. A column with NULLs is one violation with their count.
    """
    parts = []
    spark = df.sparkSession
    sets = ([("primary", list(primary))] if primary else []) + [("unique", list(u)) for u in unique]
    for kind, cols in sets:
        src = df if kind == "primary" else df.dropna(subset=cols)
        dup = src.groupBy(*cols).count().filter(F.col("count") > 1)
        parts.append(dup.select(F.lit(table_name).alias("table_name"), F.lit(kind).alias("kind"),
                                F.lit(",".join(cols)).alias("columns"), _key_text(cols).alias("key_value"),
                                F.col("count").cast("long").alias("count")))
    nn = list(not_null) + (list(primary) if primary else [])
    nn = list(dict.fromkeys(nn))
    if nn:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in nn])
        stacked = counts.select(F.explode(F.array(*[F.struct(F.lit(c).alias("columns"), F.col(c).alias("count"))
                                                    for c in nn])).alias("s")).select("s.*")
        parts.append(stacked.filter(F.col("count") > 0).select(
            F.lit(table_name).alias("table_name"), F.lit("not_null").alias("kind"), "columns",
            F.lit(None).cast("string").alias("key_value"), F.col("count").cast("long").alias("count")))
    if not parts:
        return spark.createDataFrame([], "table_name string, kind string, columns string, key_value string, count long")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_keys_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return (check_keys(t.logstore, "logstore", primary=["id"])
            .unionByName(check_keys(t.role_assignment, "role_assignment", unique=[["userid", "roleid", "contextid"]])))


def apply_retention(df: DataFrame, ts_col: str, days: int, as_of: int, inclusive: bool = False) -> DataFrame:
    """Drop rows older than ``as_of - days``; ``days <= 0`` keeps all rows; NULL times are kept.

    ``inclusive`` also drops rows exactly at the cutoff (the recycle-bin rule).
    """
    if days <= 0:
        return df
    cutoff = as_of - days * 86400
    expired = (F.col(ts_col) <= cutoff) if inclusive else (F.col(ts_col) < cutoff)
    return df.filter(~F.coalesce(expired, F.lit(False)))


def apply_log_retention_job(spark: SparkSession, root: str, as_of: int = REPORT_AS_OF, days: int = 90) -> DataFrame:
    """Rewrite the log without expired rows and read the new copy back."""
    out = new_run_dir(spark, "log-retention")
    apply_retention(Tables(spark, root).logstore, "timecreated", days, as_of).write.parquet(out)
    return spark.read.parquet(out).select("id", "timecreated", "courseid", "userid")


# Tables that carry a user, and the column naming that user.
USER_COLUMNS = (
    ("account", "id"), ("role_assignment", "userid"), ("logstore", "userid"), ("grade", "userid"),
    ("quiz_attempt", "userid"), ("forum_post", "userid"), ("xapi_statement", "userid"),
)


def cascade_delete_users(spark: SparkSession, tables: dict[str, DataFrame], user_ids, out_dir: str) -> DataFrame:
    """Erase the users' rows from every table; log rows that only name them as related user keep
    their row with ``relateduserid`` set to NULL. Writes each rewritten table under ``out_dir``.

    ``user_ids`` is a list of ids or a one-column DataFrame of ids of any size; the anti joins are
    planned by size, so a long erasure list is shuffled rather than broadcast.
    """
    if isinstance(user_ids, DataFrame):
        ids = user_ids.select(F.col(user_ids.columns[0]).cast("long").alias("_uid")).distinct()
    else:
        ids = spark.createDataFrame([(int(u),) for u in user_ids], "_uid long")
    counts = []
    for name, col in USER_COLUMNS:
        df = tables[name]
        kept = df.join(ids, df[col] == ids["_uid"], "left_anti")
        if name == "logstore":
            rel = ids.withColumnRenamed("_uid", "_rel").withColumn("_hit", F.lit(True))
            kept = (kept.join(rel, kept["relateduserid"] == rel["_rel"], "left")
                    .withColumn("relateduserid", F.when(F.col("_hit"), F.lit(None).cast("long"))
                                .otherwise(F.col("relateduserid")))
                    .drop("_rel", "_hit"))
        path = os.path.join(out_dir, name)
        kept.write.parquet(path)
        counts.append((name, df, path))
    rows = [(name, df.count(), spark.read.parquet(path).count()) for name, df, path in counts]
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long")


def default_erasure_ids(account: DataFrame) -> DataFrame:
    """Users erased by the registered run: every account marked deleted."""
    return account.filter(F.col("deleted")).select("id")


def cascade_delete_user_job(spark: SparkSession, root: str, user_ids=None) -> DataFrame:
    t = Tables(spark, root)
    ids = list(user_ids) if user_ids is not None else default_erasure_ids(t.account)
    tables = {name: getattr(t, name) for name, _ in USER_COLUMNS}
    return cascade_delete_users(spark, tables, ids, new_run_dir(spark, "erasure"))


def idle_quiz_previews(quiz_attempt: DataFrame, as_of: int) -> DataFrame:
    """Preview attempts with no start or finish in the last 24 hours."""
    limit = as_of - 86400
    return quiz_attempt.filter(F.col("preview") & (F.col("timestart") <= limit) & (F.col("timefinish") <= limit)) \
        .select("id", "quiz", "userid")


def idle_quiz_previews_job(spark: SparkSession, root: str, as_of: int = REPORT_AS_OF) -> DataFrame:
    return idle_quiz_previews(Tables(spark, root).quiz_attempt, as_of)


def backlog_health(queue: DataFrame, as_of: int, time_col: str = "nextruntime", by=(), warn: int = 600,
                   error: int = 14400) -> DataFrame:
    """Health of the waiting tasks, of the whole queue or per group.

    ``oldest_age`` is the greatest time in seconds that a task has been due, negative if all lie ahead. The level is ERROR or
    WARNING strictly above these limits, else INFO, or OK without tasks. The whole queue has one row, even when empty.
    """
    ages = queue.groupBy(*by).agg(F.count("*").alias("tasks"), (F.lit(as_of).cast("long") - F.min(time_col)).alias("oldest_age"))
    level = (F.when(F.col("oldest_age") > error, "ERROR").when(F.col("oldest_age") > warn, "WARNING")
             .when(F.col("tasks") > 0, "INFO").otherwise("OK"))
    return ages.withColumn("level", level)


def overdue_items(df: DataFrame, as_of: int, rule: str = "refresh", interval_col: str = "interval",
                  last_col: str = "lastrun", deadline_col: str = "deadline", phase_col: str = "phase",
                  enabled_col: str = "enabled", processed_col: str = "processed") -> DataFrame:
    """Items due for processing at ``as_of``.

    ``refresh``: ``interval > 0`` and ``last + interval < as_of``. ``deadline``: enabled, in
    phase 20, ``0 < deadline < as_of``, and never processed or last processed before the deadline.
    """
    if rule == "refresh":
        return df.filter((F.col(interval_col) > 0) & (F.col(last_col) + F.col(interval_col) < as_of))
    if rule == "deadline":
        return df.filter(F.col(enabled_col) & (F.col(phase_col) == 20) & (F.col(deadline_col) > 0)
                         & (F.col(deadline_col) < as_of)
                         & (F.col(processed_col).isNull() | (F.col(processed_col) < F.col(deadline_col))))
    raise ValueError(f"unknown rule {rule!r}")


def union_ids(*dfs: DataFrame, distinct: bool = True) -> DataFrame:
    """Merge user-id lists from several queries, appended or as a set."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out.distinct() if distinct else out


def distinct_rows(df: DataFrame, cols) -> DataFrame:
    """Multi-column SELECT DISTINCT."""
    return df.select(*cols).distinct()


# DuckDB statements of the same results.
FIND_ORPHANS_SQL = """
SELECT 'course.category' AS relation, c.id AS child_id, c.category AS missing_key FROM course c
WHERE (c.category IS NULL OR c.category <> 0) AND NOT EXISTS (SELECT 1 FROM course_category p WHERE p.id = c.category)
UNION ALL
SELECT 'role_assignment.contextid', r.id, r.contextid FROM role_assignment r
WHERE NOT EXISTS (SELECT 1 FROM context p WHERE p.id = r.contextid)
UNION ALL
SELECT 'course_module.course', m.id, m.course FROM course_module m
WHERE NOT EXISTS (SELECT 1 FROM course p WHERE p.id = m.course)
"""

EVENT_PAYLOAD_FIELDS_SQL = """
WITH l AS (SELECT DISTINCT id, other FROM logstore),
k AS (SELECT id, other, CASE WHEN json_valid(other) AND json_type(other) = 'OBJECT' THEN 'json'
        WHEN other IS NULL OR trim(other) = 'null' THEN 'null' ELSE 'legacy' END AS payload_kind FROM l)
SELECT id, payload_kind,
  CASE WHEN payload_kind = 'json' AND json_type(other, '$.quizid') IN ('BIGINT', 'UBIGINT')
    THEN TRY_CAST(json_extract(other, '$.quizid') AS BIGINT) END AS quizid,
  CASE WHEN payload_kind = 'json' AND json_type(other, '$.forumid') IN ('BIGINT', 'UBIGINT')
    THEN TRY_CAST(json_extract(other, '$.forumid') AS BIGINT) END AS forumid,
  CASE WHEN payload_kind = 'json' AND json_type(other, '$.discussionid') IN ('BIGINT', 'UBIGINT')
    THEN TRY_CAST(json_extract(other, '$.discussionid') AS BIGINT) END AS discussionid,
  CASE WHEN payload_kind = 'json' AND json_type(other, '$.submitterid') IN ('BIGINT', 'UBIGINT')
    THEN TRY_CAST(json_extract(other, '$.submitterid') AS BIGINT) END AS submitterid
FROM k
"""

OVERDUE_ASSIGNMENTS_SQL = f"""
WITH m AS (SELECT id AS module_id, course, duedate FROM course_module
           WHERE modname = 'assign' AND duedate > 0 AND duedate < {REPORT_AS_OF}),
s AS (SELECT DISTINCT c.instanceid AS course, ra.userid FROM role_assignment ra
      JOIN context c ON c.id = ra.contextid AND c.contextlevel = 50 WHERE ra.roleid = 5)
SELECT m.module_id, s.userid, m.duedate FROM m JOIN s ON s.course = m.course
WHERE NOT EXISTS (SELECT 1 FROM logstore l WHERE l.component = 'mod_assign' AND l.action = 'submitted'
  AND l.contextinstanceid = m.module_id AND l.userid = s.userid AND l.timecreated <= m.duedate)
"""

SCAN_MODIFIED_SINCE_SQL = f"""
SELECT row_number() OVER (ORDER BY timeadded, id) AS position, id, course, modname, timeadded
FROM course_module WHERE timeadded >= {DEFAULT_SINCE} AND course <> 0
"""

CHECK_KEYS_SQL = """
SELECT 'logstore' AS table_name, 'primary' AS kind, 'id' AS columns, coalesce(CAST(id AS VARCHAR), 'NULL') AS key_value,
  count(*) AS count FROM logstore GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'logstore', 'not_null', 'id', NULL, count(*) FROM logstore WHERE id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'role_assignment', 'unique', 'userid,roleid,contextid',
  CAST(userid AS VARCHAR) || '|' || CAST(roleid AS VARCHAR) || '|' || CAST(contextid AS VARCHAR), count(*)
FROM role_assignment WHERE userid IS NOT NULL AND roleid IS NOT NULL AND contextid IS NOT NULL
GROUP BY userid, roleid, contextid HAVING count(*) > 1
"""

APPLY_LOG_RETENTION_SQL = f"""
SELECT id, timecreated, courseid, userid FROM logstore
WHERE timecreated IS NULL OR timecreated >= {REPORT_AS_OF - 90 * 86400}
"""

IDLE_QUIZ_PREVIEWS_SQL = f"""
SELECT id, quiz, userid FROM quiz_attempt
WHERE preview AND timestart <= {REPORT_AS_OF - 86400} AND timefinish <= {REPORT_AS_OF - 86400}
"""
