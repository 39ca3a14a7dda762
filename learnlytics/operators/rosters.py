"""Enrolments of users in courses: readable rosters, and the subscribers of forums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.config import SITE_COURSE_ID
from learnlytics.functions.columns import code_label, full_name
from learnlytics.operators.assessment import evaluate_access
from learnlytics.sources.tables import Tables

#: Readable enrolment states by their codes.
ENROLMENT_STATES = {0: "Active", 1: "Suspended", 2: "Not current"}


def readable_roster(enrolments: DataFrame, account: DataFrame) -> DataFrame:
    """Every enrolment with the user's full name and the state as a label.

    Unknown codes have no label, and users without an account no name.
    """
    names = account.select(F.col("id").alias("userid"), full_name("firstname", "lastname").alias("fullname"))
    return enrolments.join(names, "userid", "left").select("id", "courseid", "userid", "fullname",
                                                           code_label("status", ENROLMENT_STATES).alias("status"))


def readable_roster_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return readable_roster(t.user_enrolment, t.account)


def forum_subscribers(subscriptions: DataFrame, course_module: DataFrame, enrolments: DataFrame, account: DataFrame,
                      rules: DataFrame, profiles: DataFrame, groups: DataFrame, grade_percents: DataFrame, as_of: int) -> DataFrame:
    """``(forum, userid, email)``: who gets the posts of each forum, for all forums at once.

    ``subscriptions`` has ``(forum, userid)``. Subscribers must have an account that isn't deleted, be actively enrolled in the
    forum's course (everyone is in the front page), and be let in by the forum's access rules at ``as_of``. Rules, profiles,
    groups and grades are those of :func:`evaluate_access`; a forum without rules is open.
    """
    forums = course_module.filter(F.col("modname") == "forum").select(F.col("id").alias("forum"), F.col("course").alias("courseid"))
    users = account.filter(~F.col("deleted")).select(F.col("id").alias("userid"), "email")
    active = enrolments.filter(F.col("status") == 0).select("courseid", "userid", F.lit(True).alias("_active")).distinct()
    readers = (subscriptions.select("forum", "userid").distinct().join(forums, "forum").join(active, ["courseid", "userid"], "left")
               .filter(F.col("_active") | (F.col("courseid") == SITE_COURSE_ID)).join(users, "userid"))
    access = evaluate_access(readers.select("userid", F.col("forum").alias("moduleid")), rules, grade_percents, profiles, groups, as_of)
    let_in = access.filter("available").select(F.col("moduleid").alias("forum"), "userid")
    return readers.join(let_in, ["forum", "userid"], "left_semi").select("forum", "userid", "email")


READABLE_ROSTER_SQL = """
SELECT e.id, e.courseid, e.userid,
  CASE WHEN a.id IS NOT NULL THEN trim(trim(a.firstname) || ' ' || trim(a.lastname)) END AS fullname,
  CASE e.status WHEN 0 THEN 'Active' WHEN 1 THEN 'Suspended' WHEN 2 THEN 'Not current' END AS status
FROM user_enrolment e LEFT JOIN account a ON a.id = e.userid
"""
