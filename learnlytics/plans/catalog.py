"""Ready-made report definitions over the platform tables, and their jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.plans.report import (INTEGER, TIMESTAMP, Aggregation, Entity, Filter, ReportColumn,
                                      ReportDefinition, register_aggregation, run_report)
from learnlytics.sources.tables import Tables


def _tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    t = Tables(spark, root)
    return {n: getattr(t, n) for n in names}


# Accounts grouped by first name as stored, with the builder's standard aggregations.
USER_NAME_AGGREGATES = ReportDefinition(
    main="account", alias="a",
    conditions=["NOT a.deleted"],
    columns=[
        ReportColumn("firstname", "a.firstname"),
        ReportColumn("users", "a.id", "count"),
        ReportColumn("distinct_lastnames", "a.lastname", "countdistinct"),
        ReportColumn("any_suspended_min", "a.suspended", "min", "yesno"),
        ReportColumn("any_suspended_max", "a.suspended", "max", "yesno"),
        ReportColumn("percent_suspended", "a.suspended", "percent"),
        ReportColumn("lastnames", "a.lastname", "groupconcatdistinct"),
    ],
    sort=[("firstname", True)])


def user_name_aggregates_job(spark: SparkSession, root: str) -> DataFrame:
    return run_report(_tables(spark, root, ["account"]), USER_NAME_AGGREGATES)


# Student and teacher activity per course and role: the log joined to courses, course
# contexts, role assignments and accounts. Only entities a column or condition uses are joined.
COURSE_ROLE_ACTIVITY = ReportDefinition(
    main="logstore", alias="l",
    entities=[
        Entity("course", "c", "c.id = l.courseid"),
        Entity("context", "x", "x.contextlevel = 50 AND x.instanceid = l.courseid"),
        Entity("role_assignment", "r", "r.contextid = x.id AND r.userid = l.userid"),
        Entity("account", "u", "u.id = l.userid"),
    ],
    conditions=["l.courseid > 1", "l.userid <> 0"],
    filters=[Filter("l.crud", "in", ["c", "r", "u"]), Filter("l.edulevel", ">=", 1)],
    columns=[
        ReportColumn("course", "c.shortname"),
        ReportColumn("roleid", "coalesce(r.roleid, 0)"),
        ReportColumn("events", "l.id", "countdistinct"),
        ReportColumn("users", "l.userid", "countdistinct"),
        ReportColumn("first_event", "l.timecreated", "min", "date"),
        ReportColumn("last_event", "l.timecreated", "max", "date"),
        ReportColumn("anonymous_share", "l.anonymous", "percent"),
        ReportColumn("countries", "nullif(u.country, '')", "groupconcatdistinct"),
    ],
    sort=[("course", True), ("roleid", True)])


def course_role_activity(tables: dict[str, DataFrame]) -> DataFrame:
    """The report over distinct events and roles, so that shares count an event once for each role, however often it was delivered."""
    events = tables["logstore"].select("id", "courseid", "userid", "crud", "edulevel", "timecreated", "anonymous").distinct()
    roles = tables["role_assignment"].select("contextid", "userid", "roleid").distinct()
    return run_report({**tables, "logstore": events, "role_assignment": roles}, COURSE_ROLE_ACTIVITY)


def run_report_job(spark: SparkSession, root: str) -> DataFrame:
    return course_role_activity(_tables(spark, root, ["logstore", "course", "context", "role_assignment", "account"]))


# A user-declared aggregation: days between the first and last value of a time column.
ACTIVE_SPAN_DAYS = Aggregation(
    name="active_span_days",
    accepts=(INTEGER, TIMESTAMP),
    expr=lambda c: (F.max(c) - F.min(c)).cast("double") / F.lit(86400.0),
    formatter=lambda v: F.format_string("%.1f days", v))


def custom_aggregation_job(spark: SparkSession, root: str) -> DataFrame:
    """Per course: distinct events and the user-declared active span of their times."""
    register_aggregation(ACTIVE_SPAN_DAYS)
    definition = ReportDefinition(
        main="logstore", alias="l",
        conditions=["l.courseid > 1"],
        columns=[ReportColumn("courseid", "l.courseid"),
                 ReportColumn("events", "l.id", "countdistinct"),
                 ReportColumn("active_span", "l.timecreated", "active_span_days")],
        sort=[("courseid", True)])
    return run_report(_tables(spark, root, ["logstore"]), definition)


USER_NAME_AGGREGATES_SQL = """
SELECT firstname, count(*) AS users, count(DISTINCT lastname) AS distinct_lastnames,
       CASE WHEN bool_and(suspended) THEN 'Yes' ELSE 'No' END AS any_suspended_min,
       CASE WHEN bool_or(suspended) THEN 'Yes' ELSE 'No' END AS any_suspended_max,
       (floor((2000 * sum(suspended::INT) + count(*)) / (2 * count(*)))::BIGINT // 10)::VARCHAR || '.' ||
       (floor((2000 * sum(suspended::INT) + count(*)) / (2 * count(*)))::BIGINT % 10)::VARCHAR || '%'
         AS percent_suspended,
       string_agg(DISTINCT lastname, ', ' ORDER BY lastname) AS lastnames
FROM account WHERE NOT deleted GROUP BY firstname
"""

CUSTOM_AGGREGATION_SQL = """
SELECT courseid, count(DISTINCT id) AS events,
       printf('%.1f days', (max(timecreated) - min(timecreated)) / 86400.0) AS active_span
FROM logstore WHERE courseid > 1 GROUP BY courseid
"""
