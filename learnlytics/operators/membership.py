"""Enrolment synchronisation: the role assignments to add and remove so that course enrolments
match cohort members and linked (meta) courses, and retention of child rows by their parent's
own keep period.

Both are set differences expressed as anti joins on keys, so they scale with the tables and
never compare all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.config import ROLE_STUDENT

COHORT = "enrol_cohort"
META = "enrol_meta"


def desired_enrolments(cohort_members: DataFrame, cohort_links: DataFrame, course_links: DataFrame,
                       parent_enrolments: DataFrame, excluded_roles=(), roleid: int = ROLE_STUDENT) -> DataFrame:
    """Enrolments the sync should maintain: ``(courseid, userid, roleid, component)``.

    ``cohort_members``: ``(cohortid, userid)``; ``cohort_links``: ``(courseid, cohortid)`` make
    cohort members students of the course. ``course_links``: ``(courseid, parentid)`` copy the
    parent course's enrolments ``(courseid, userid, roleid)``, except ``excluded_roles``.
    """
    from_cohorts = (cohort_links.join(cohort_members, "cohortid")
                    .select("courseid", "userid", F.lit(roleid).cast("long").alias("roleid"),
                            F.lit(COHORT).alias("component")))
    parents = parent_enrolments.withColumnRenamed("courseid", "parentid")
    if excluded_roles:
        parents = parents.filter(~F.col("roleid").isin(list(excluded_roles)))
    from_meta = (course_links.join(parents, "parentid")
                 .select("courseid", "userid", F.col("roleid").cast("long"), F.lit(META).alias("component")))
    return from_cohorts.unionByName(from_meta).distinct()


def sync_membership(desired: DataFrame, current: DataFrame) -> DataFrame:
    """Rows ``(action, courseid, userid, roleid, component)``: ``add`` for desired enrolments not
    held, ``remove`` for enrolments held through a synced component that are no longer desired.
    Manual and self enrolments are never removed."""
    keys = ["courseid", "userid", "roleid", "component"]
    held = current.filter(F.col("component").isin(COHORT, META)).select(*keys).distinct()
    add = desired.select(*keys).join(held, keys, "left_anti").withColumn("action", F.lit("add"))
    remove = held.join(desired.select(*keys), keys, "left_anti").withColumn("action", F.lit("remove"))
    return add.unionByName(remove).select("action", *keys)


def retention_by_parent(rows: DataFrame, parents: DataFrame, as_of: int, parent_key: str = "chatid",
                        time_col: str = "timestamp") -> DataFrame:
    """Rows left after deleting those older than their own parent's ``keepdays``.

    ``parents``: ``(id, keepdays)``. Zero keep days, or a parent that does not exist, keeps the
    rows. The parent table is small next to its rows; the join is left to the planner.
    """
    p = parents.select(F.col("id").alias(parent_key), F.col("keepdays").alias("_keep"))
    j = rows.join(p, parent_key, "left")
    expired = (F.col("_keep") > 0) & (F.col(time_col) < F.lit(as_of) - F.col("_keep") * F.lit(86400))
    return j.filter(~F.coalesce(expired, F.lit(False))).drop("_keep")
