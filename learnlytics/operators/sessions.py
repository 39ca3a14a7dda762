"""Time on task: the log of each user in a course, cut into study sessions wherever it pauses."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.config import LEVEL_MODULE, SITE_COURSE_ID, new_run_dir
from learnlytics.sources.tables import Tables


def study_sessions(logstore: DataFrame, gap: int = 1800) -> DataFrame:
    """One row per session: a pause of more than ``gap`` seconds ends it. Events made by someone acting as the user don't count."""
    own = logstore.filter((F.col("userid") > 0) & (F.col("courseid") > SITE_COURSE_ID) & F.coalesce(F.col("realuserid") == 0, F.lit(True)))
    events = own.select("id", "userid", "courseid", "timecreated", F.when(F.col("contextlevel") == LEVEL_MODULE, F.col("contextinstanceid")).alias("activity")).distinct()
    # Events of one second are counted before the shuffle and make one row.
    seconds = events.groupBy("userid", "courseid", "timecreated").agg(F.count("*").alias("n"), F.collect_set("activity").alias("activities"))
    # Times are whole seconds, so half a second more leaves no doubt that a pause of exactly the gap continues the session.
    session = F.session_window(F.timestamp_seconds("timecreated"), f"{gap * 1000 + 500} milliseconds")
    found = seconds.groupBy("userid", "courseid", session).agg(
        F.min("timecreated").alias("started"), F.max("timecreated").alias("ended"), F.sum("n").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_set("activities")))).cast("long").alias("activities"))
    return found.select("userid", "courseid", "started", "ended", (F.col("ended") - F.col("started")).alias("seconds"), "events", "activities")


def study_time(sessions: DataFrame) -> DataFrame:
    """Total study time per user and course."""
    return sessions.groupBy("userid", "courseid").agg(F.count("*").alias("sessions"), F.sum("seconds").alias("seconds"), F.sum("events").alias("events"))


def study_sessions_job(spark: SparkSession, root: str, gap: int = 1800) -> DataFrame:
    """Writes the sessions and, from them, the study time per user and course."""
    out = new_run_dir(spark, "study-time")
    study_sessions(Tables(spark, root).logstore, gap).write.parquet(os.path.join(out, "sessions"))
    sessions = spark.read.parquet(os.path.join(out, "sessions"))
    study_time(sessions).write.parquet(os.path.join(out, "totals"))
    return sessions


STUDY_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT id, userid, courseid, timecreated, CASE WHEN contextlevel = 70 THEN contextinstanceid END AS activity
           FROM logstore WHERE userid > 0 AND courseid > 1 AND coalesce(realuserid, 0) = 0),
p AS (SELECT *, CASE WHEN timecreated - lag(timecreated) OVER w <= 1800 THEN 0 ELSE 1 END AS new FROM e WINDOW w AS (PARTITION BY userid, courseid ORDER BY timecreated, id)),
s AS (SELECT *, sum(new) OVER (PARTITION BY userid, courseid ORDER BY timecreated, id) AS session FROM p)
SELECT userid, courseid, min(timecreated) AS started, max(timecreated) AS ended, max(timecreated) - min(timecreated) AS seconds,
       count(*) AS events, count(DISTINCT activity) AS activities
FROM s GROUP BY userid, courseid, session
"""
