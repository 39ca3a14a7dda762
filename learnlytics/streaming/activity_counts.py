"""The daily activity-count mart kept current from the log stream.

Each micro-batch:

1. reads the greatest event time of earlier batches from the progress table and sets the
   watermark ``greatest - lateness`` (no watermark before the first batch);
2. reports the dates of kept rows older than the watermark to ``late_dates`` for a later
   repair, and drops those rows;
3. drops ids already accepted (anti join on the id blocks the batch spans);
4. writes the batch's per-course, per-day counts as a delta partition, then rebuilds the mart
   days this batch touched from all their deltas (an upsert of day rows);
5. records its own greatest time in the progress table.

Every write is keyed by the batch id, so a replayed batch repeats its writes exactly. Days whose
rows came too late are repaired afterwards by :func:`repair_late_days`, which replaces them
from the full log and records the recovered rows as a delta; the mart then equals the batch
daily mart, and stays equal when the stream touches those days again.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.config import materialize, new_run_dir
from learnlytics.functions.columns import utc_date
from learnlytics.operators.engagement import COUNT_NAMES, kept_views, view_count_aggs
from learnlytics.operators.etl import clean_and_reload_days, read_daily_mart, write_days
from learnlytics.sources.tables import Tables, table_path
from learnlytics.streaming.common import (id_block, new_by_id, path_exists, read_batches, run_to_end,
                                          table_stream, write_batch)

MART = "activity_counts_daily"
#: Columns of the log that the counts need.
VIEW_INPUTS = ["id", "courseid", "component", "action", "contextlevel", "timecreated"]


def _paths(warehouse: str) -> dict[str, str]:
    return {name: os.path.join(warehouse, name)
            for name in (MART, "stream_progress", "stream_late_dates", "stream_accepted_ids", "stream_deltas")}


def _seconds(lateness: str) -> int:
    number, unit = lateness.split()
    per = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}
    return int(number) * per[unit.rstrip("s")]


def activity_batch(spark: SparkSession, batch: DataFrame, batch_id: int, warehouse: str, lateness_s: int) -> None:
    p = _paths(warehouse)
    # Only these columns are kept in memory; whole log rows would be several times as large.
    batch = batch.select(*VIEW_INPUTS).persist()
    try:
        seen = read_batches(spark, p["stream_progress"], "max_time long", before=batch_id).agg(F.max("max_time")).first()[0]
        kept = kept_views(batch).withColumn("event_date", utc_date("timecreated"))
        if seen is not None:
            watermark = int(seen) - lateness_s
            late = kept.filter(F.col("timecreated") < watermark)
            write_batch(late.select("event_date").distinct(), p["stream_late_dates"], batch_id)
            kept = kept.filter(F.col("timecreated") >= watermark)
        fresh = new_by_id(spark, kept, p["stream_accepted_ids"], batch_id).persist()
        write_batch(fresh.select("id", "event_date", "id_block"), p["stream_accepted_ids"], batch_id, ["id_block"])
        delta = (fresh.groupBy("courseid", "event_date")
                 .agg(*view_count_aggs(), F.min("timecreated").alias("first_time"),
                      F.max("timecreated").alias("last_time")))
        write_batch(delta, p["stream_deltas"], batch_id, ["event_date"])
        touched = [r[0] for r in fresh.select("event_date").distinct().collect()]
        fresh.unpersist()
        if touched:
            deltas = spark.read.parquet(p["stream_deltas"]).filter(
                F.col("event_date").isin(touched) & (F.col("batch_id") <= batch_id))
            days = (deltas.groupBy("courseid", "event_date")
                    .agg(*[F.sum(n).cast("long").alias(n) for n in COUNT_NAMES],
                         F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")))
            write_days(days, p[MART])
        top = batch.agg(F.max("timecreated")).first()[0]
        best = max(x for x in (seen, top) if x is not None) if (seen is not None or top is not None) else None
        write_batch(spark.createDataFrame([(best,)], "max_time long"), p["stream_progress"], batch_id)
    finally:
        batch.unpersist()


def stream_activity_counts(spark: SparkSession, source: DataFrame, warehouse: str, checkpoint: str,
                           lateness: str = "1 day") -> None:
    """Keep the daily mart under ``warehouse`` current from ``source``; resumes from ``checkpoint``."""
    lateness_s = _seconds(lateness)
    writer = source.writeStream.foreachBatch(lambda df, bid: activity_batch(spark, df, bid, warehouse, lateness_s))
    run_to_end(writer, checkpoint)


def late_dates(spark: SparkSession, warehouse: str) -> list:
    """Dates that lost rows to the lateness limit and await repair."""
    path = _paths(warehouse)["stream_late_dates"]
    if not path_exists(spark, path):
        return []
    return sorted(r[0] for r in spark.read.parquet(path).select("event_date").distinct().collect())


def _repair_id(dates) -> int:
    """A negative batch id fixed by the set of dates, so a repeated repair overwrites its own rows."""
    key = ",".join(str(d) for d in sorted(dates))
    return -1 - int(hashlib.sha256(key.encode()).hexdigest()[:12], 16)


def repair_late_days(spark: SparkSession, log: DataFrame, warehouse: str) -> DataFrame:
    """Replace the days that dropped late rows from the full log (a day reload).

    The rows the stream never accepted on those days are also recorded as a repair delta and as
    accepted ids, under a batch id fixed by the dates, so a later micro-batch that rebuilds one of
    these days from its deltas keeps the repaired rows, and a copy arriving later is not counted.
    """
    dates = late_dates(spark, warehouse)
    if dates:
        p = _paths(warehouse)
        clean_and_reload_days(spark, log, warehouse, dates)
        rid = _repair_id(dates)
        kept = (kept_views(log).withColumn("event_date", utc_date("timecreated"))
                .filter(F.col("event_date").isin(dates)))
        accepted = (spark.read.parquet(p["stream_accepted_ids"])
                    .filter(F.col("event_date").isin(dates) & (F.col("batch_id") != rid)).select("id"))
        missing = materialize(kept.join(accepted, "id", "left_anti").withColumn("id_block", id_block("id")))
        delta = (missing.groupBy("courseid", "event_date")
                 .agg(*view_count_aggs(), F.min("timecreated").alias("first_time"),
                      F.max("timecreated").alias("last_time")))
        write_batch(delta, p["stream_deltas"], rid, ["event_date"])
        write_batch(missing.select("id", "event_date", "id_block"), p["stream_accepted_ids"], rid, ["id_block"])
    return spark.createDataFrame([(d,) for d in dates], "event_date date")


def stream_activity_counts_job(spark: SparkSession, root: str, lateness: str = "1 day") -> DataFrame:
    """Run the stream, restart it once from its progress, repair late days, return the mart."""
    t = Tables(spark, root)
    wh = new_run_dir(spark, "stream-activity")
    ckpt = os.path.join(wh, "checkpoint")
    for _ in range(2):
        stream_activity_counts(spark, table_stream(spark, table_path(root, "logstore")), wh, ckpt, lateness)
    repair_late_days(spark, t.logstore, wh)
    return read_daily_mart(spark, os.path.join(wh, MART)).select(
        "courseid", "event_date", *COUNT_NAMES, "first_time", "last_time")


DAILY_ACTIVITY_SQL = """
WITH v AS (SELECT DISTINCT id, courseid, component, timecreated FROM logstore
           WHERE contextlevel = 70 AND action = 'viewed')
SELECT courseid, CAST(to_timestamp(floor(timecreated / 86400) * 86400) AS DATE) AS event_date,
       count(*) FILTER (WHERE component = 'mod_resource') AS file_views,
       count(*) FILTER (WHERE component = 'mod_page') AS video_views,
       count(*) FILTER (WHERE component = 'mod_forum') AS forum_views,
       count(*) FILTER (WHERE component = 'mod_quiz') AS quiz_views,
       count(*) FILTER (WHERE component = 'mod_assign') AS assignment_views,
       count(*) FILTER (WHERE component = 'mod_url') AS url_views,
       min(timecreated) AS first_time, max(timecreated) AS last_time
FROM v GROUP BY 1, 2
"""
