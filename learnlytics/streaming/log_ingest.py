"""Log ingestion and live tailing from the log stream.

``stream_log_ingest`` appends every event of the incoming stream to a stored log exactly once.
Redelivered copies carry the same id; each micro-batch drops ids already stored by an anti join
that reads only the id blocks the batch spans, so late rows are kept whatever their delay and
the state is the stored table itself rather than an ever-growing state store.

``stream_live_log`` tails the stream from a cursor (a log id), for one course or all, adding
the user's full name, and keeps the cursor across restarts in the stream checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.config import new_run_dir
from learnlytics.functions.columns import full_name
from learnlytics.sources.tables import SCHEMAS, Tables, table_path
from learnlytics.streaming.common import new_by_id, path_exists, run_to_end, table_stream, write_batch

LOG_COLUMNS = [f.name for f in SCHEMAS["logstore"].fields]


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, stored_path: str) -> None:
    """Append the rows of one micro-batch whose ids are not stored yet."""
    batch = batch.persist()
    try:
        fresh = new_by_id(spark, batch, stored_path, batch_id)
        write_batch(fresh, stored_path, batch_id, ["id_block"])
    finally:
        batch.unpersist()


def stream_log_ingest(spark: SparkSession, source: DataFrame, stored_path: str, checkpoint: str) -> None:
    """Run the ingestion over the available input; a later call resumes from ``checkpoint``."""
    writer = source.writeStream.foreachBatch(lambda df, bid: ingest_batch(spark, df, bid, stored_path))
    run_to_end(writer, checkpoint)


def read_stored_log(spark: SparkSession, stored_path: str) -> DataFrame:
    if not path_exists(spark, stored_path):
        return spark.createDataFrame([], SCHEMAS["logstore"])
    return spark.read.parquet(stored_path).select(*LOG_COLUMNS)


def stream_log_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the log as a stream, restart once from the saved progress, and return the stored rows."""
    wd = new_run_dir(spark, "log-ingest")
    stored, ckpt = os.path.join(wd, "log"), os.path.join(wd, "checkpoint")
    for _ in range(2):
        stream_log_ingest(spark, table_stream(spark, table_path(root, "logstore")), stored, ckpt)
    return read_stored_log(spark, stored).select("id", "eventname", "courseid", "userid", "timecreated")


# ---------------------------------------------------------------- live log

def tail_batch(spark: SparkSession, batch: DataFrame, batch_id: int, account: DataFrame, stored_path: str) -> None:
    batch = batch.persist()
    try:
        fresh = new_by_id(spark, batch, stored_path, batch_id)
        names = account.select(F.col("id").alias("userid"), full_name("firstname", "lastname").alias("full_name"))
        out = fresh.join(names, "userid", "left").select(
            "id", "timecreated", "userid", "full_name", "eventname", "courseid", "id_block")
        write_batch(out, stored_path, batch_id, ["id_block"])
    finally:
        batch.unpersist()


def stream_live_log(spark: SparkSession, source: DataFrame, account: DataFrame, stored_path: str,
                    checkpoint: str, course_id: int | None = None, cursor: int = 0) -> None:
    """Tail events after ``cursor`` for one course (or all when ``course_id`` is None)."""
    rows = source.filter(F.col("id") > F.lit(cursor))
    if course_id is not None:
        rows = rows.filter(F.col("courseid") == F.lit(course_id))
    rows = rows.select("id", "timecreated", "userid", "eventname", "courseid")
    writer = rows.writeStream.foreachBatch(lambda df, bid: tail_batch(spark, df, bid, account, stored_path))
    run_to_end(writer, checkpoint)


def live_log_result(spark: SparkSession, stored_path: str) -> DataFrame:
    """The tailed events with ``next_cursor``, the greatest id returned."""
    if not path_exists(spark, stored_path):
        return spark.createDataFrame(
            [], "id long, timecreated long, userid long, full_name string, eventname string, courseid long, "
                "next_cursor long")
    rows = spark.read.parquet(stored_path).select("id", "timecreated", "userid", "full_name", "eventname", "courseid")
    top = rows.agg(F.max("id")).first()[0]
    return rows.withColumn("next_cursor", F.lit(top).cast("long"))


def stream_live_log_job(spark: SparkSession, root: str, course_id: int | None = None, cursor: int = 0) -> DataFrame:
    t = Tables(spark, root)
    wd = new_run_dir(spark, "live-log")
    stored, ckpt = os.path.join(wd, "events"), os.path.join(wd, "checkpoint")
    for _ in range(2):
        stream_live_log(spark, table_stream(spark, table_path(root, "logstore")), t.account, stored, ckpt,
                        course_id, cursor)
    return live_log_result(spark, stored)


STREAM_LOG_INGEST_SQL = "SELECT DISTINCT id, eventname, courseid, userid, timecreated FROM logstore"

STREAM_LIVE_LOG_SQL = """
WITH l AS (SELECT DISTINCT id, timecreated, userid, eventname, courseid FROM logstore WHERE id > 0)
SELECT l.id, l.timecreated, l.userid,
       CASE WHEN a.id IS NULL THEN NULL ELSE trim(concat_ws(' ', trim(a.firstname), trim(a.lastname))) END AS full_name,
       l.eventname, l.courseid, max(l.id) OVER () AS next_cursor
FROM l LEFT JOIN account a ON a.id = l.userid
"""
