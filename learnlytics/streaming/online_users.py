"""Users online in sliding windows, kept from the log stream.

A window is ``[start, start + N minutes)`` with ``start`` on a whole UTC minute, sliding by one
minute, so each event falls in N windows. Exact distinct counts are not available on a stream,
so each micro-batch stores the distinct minutes in which a user was active, as far as it has not
seen them before, partitioned by day. The windows are laid over the stored minutes when they are
read. Copies of an event fall in the same minute, so redelivery changes nothing, and late events
are kept whatever their delay.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlytics.config import new_run_dir
from learnlytics.functions.columns import utc_date
from learnlytics.sources.tables import table_path
from learnlytics.streaming.common import path_exists, run_to_end, table_stream, write_batch


def _minute() -> Column:
    return F.floor(F.col("timecreated") / F.lit(60)).cast("long") * F.lit(60)


def active_minutes(events: DataFrame) -> DataFrame:
    """Distinct minutes with an event of a user; ``timecreated`` is the minute's start.

    Ranges of time give each task few days to write. Rows of one minute and user meet in one range, so the
    duplicates are dropped there, without a hash table of the whole input split before the shuffle.
    """
    return (events.filter(F.col("timecreated").isNotNull()).select(_minute().alias("timecreated"), "userid")
            .repartitionByRange("timecreated", "userid").distinct())


def window_pairs(events: DataFrame, minutes: int = 5) -> DataFrame:
    """Distinct ``(window_start, userid)`` pairs, window_start in epoch seconds.

    A window that also holds the user's event before this one has its pair from there, so no pair comes twice.
    """
    before = F.lag("minute").over(Window.partitionBy("userid").orderBy("minute"))
    active = (events.filter(F.col("timecreated").isNotNull()).select(_minute().alias("minute"), "userid")
              .withColumn("before", before))
    back = F.explode(F.sequence(F.lit(0), F.lit((minutes - 1) * 60), F.lit(60)))
    return (active.select("userid", "minute", "before", back.alias("back"))
            .select((F.col("minute") - F.col("back")).alias("window_start"), "userid", "before")
            .filter(F.col("before").isNull() | (F.col("window_start") > F.col("before")))
            .select("window_start", "userid"))


def online_batch(spark: SparkSession, batch: DataFrame, batch_id: int, minutes_path: str) -> None:
    active = active_minutes(batch).withColumn("event_date", utc_date("timecreated")).persist()
    try:
        fresh = active
        if path_exists(spark, minutes_path):
            bounds = active.agg(F.min("event_date"), F.max("event_date")).first()
            if bounds[0] is not None:
                stored = (spark.read.parquet(minutes_path)
                          .filter(F.col("event_date").between(bounds[0], bounds[1]) & (F.col("batch_id") < batch_id))
                          .select("timecreated", "userid"))
                fresh = active.join(stored, ["timecreated", "userid"], "left_anti")
        write_batch(fresh, minutes_path, batch_id, ["event_date"])
    finally:
        active.unpersist()


def stream_online_users(spark: SparkSession, source: DataFrame, minutes_path: str, checkpoint: str,
                        minutes: int = 5) -> None:
    """Stores the active minutes of the stream. They serve windows of any length, so ``minutes`` does not change them."""
    rows = source.select("timecreated", "userid")
    run_to_end(rows.writeStream.foreachBatch(lambda df, bid: online_batch(spark, df, bid, minutes_path)), checkpoint)


def online_counts(spark: SparkSession, minutes_path: str, minutes: int = 5) -> DataFrame:
    """One row per window holding an event: distinct users other than 0 (the not-logged-in user)."""
    pairs = window_pairs(spark.read.parquet(minutes_path), minutes)
    agg = pairs.groupBy("window_start").agg(F.count_if(F.col("userid") != 0).alias("online_users"))
    return agg.select(F.timestamp_seconds("window_start").alias("window_start"),
                      F.timestamp_seconds(F.col("window_start") + F.lit(minutes * 60)).alias("window_end"),
                      F.col("online_users").cast("long").alias("online_users"))


def stream_online_users_job(spark: SparkSession, root: str, minutes: int = 5) -> DataFrame:
    wd = new_run_dir(spark, "online-users")
    active, ckpt = os.path.join(wd, "active_minutes"), os.path.join(wd, "checkpoint")
    for _ in range(2):
        stream_online_users(spark, table_stream(spark, table_path(root, "logstore")), active, ckpt, minutes)
    return online_counts(spark, active, minutes)


ONLINE_USERS_SQL = """
WITH pairs AS (
  SELECT DISTINCT CAST(floor(timecreated / 60) * 60 - k * 60 AS BIGINT) AS ws, userid
  FROM logstore, range(0, 5) AS r(k))
SELECT CAST(to_timestamp(ws) AS TIMESTAMP) AS window_start, CAST(to_timestamp(ws + 300) AS TIMESTAMP) AS window_end,
       count(DISTINCT userid) FILTER (WHERE userid <> 0) AS online_users
FROM pairs GROUP BY ws
"""
