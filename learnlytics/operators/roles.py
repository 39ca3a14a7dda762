"""Role assignments resolved to courses: who holds which role in which course."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.config import LEVEL_COURSE


def course_contexts(context: DataFrame) -> DataFrame:
    """Course-level contexts as ``(contextid, courseid)``."""
    return (context.filter(F.col("contextlevel") == LEVEL_COURSE)
            .select(F.col("id").alias("contextid"), F.col("instanceid").alias("courseid")))


def course_roles(role_assignment: DataFrame, context: DataFrame, roles=None) -> DataFrame:
    """Distinct ``(courseid, userid, roleid)`` of assignments made in a course context.

    Roles held at other levels are not inherited; an assignment repeated under another id
    counts once. ``roles`` optionally restricts the role ids, and is applied before the join.
    """
    ra = role_assignment.select("contextid", "userid", "roleid")
    if roles is not None:
        ra = ra.filter(F.col("roleid").isin(list(roles)))
    return ra.join(course_contexts(context), "contextid").select("courseid", "userid", "roleid").distinct()


def course_roster(role_assignment: DataFrame, context: DataFrame, roles) -> DataFrame:
    """Distinct ``(courseid, userid)`` holding any of ``roles`` in the course context."""
    return course_roles(role_assignment, context, roles).select("courseid", "userid").distinct()
