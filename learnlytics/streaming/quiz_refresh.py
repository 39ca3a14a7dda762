"""Quiz statistics refreshes from bursts of quiz submissions in the log stream.

A burst opens at a submission not covered by an open burst and covers every later submission
of the same quiz up to ``window`` seconds (default an hour) after it; one refresh row per quiz
and burst is emitted when the burst closes. The rule is sequential per quiz, so it runs in
``applyInPandasWithState``, keyed by quiz: the state holds only the submissions of the quiz
that are not yet in a closed burst, ordered by time and de-duplicated by event id.

A burst starting at ``s`` is closed once the watermark passes ``s + window``: no row that is
still accepted can fall inside it. An event-time timeout at that moment emits it even when no
further submission of that quiz arrives. Submissions older than the watermark are late: the stream
can't place them any more, so it writes their quizzes and dates aside, and :func:`repaired_bursts`
rebuilds the bursts of those quizzes from the log.

When the input has ended, :func:`flush_open_bursts` writes two end-of-input marker files, each
one row far in the future, into the marker folder, which is read one file per trigger. The
first marker's batch moves the watermark past every open burst; timeouts fire in the batch that
follows, the second marker's, so every open burst is emitted, each once.
"""

from __future__ import annotations

import bisect
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from learnlytics.config import new_run_dir
from learnlytics.functions.columns import utc_date
from learnlytics.sources.tables import SCHEMAS, Tables, table_path
from learnlytics.streaming.common import path_exists, read_batches, run_to_end, table_stream, write_batch

SUBMITTED = "\\mod_quiz\\event\\attempt_submitted"
END_OF_INPUT = "\\learnlytics\\end_of_input"
END_OF_INPUT_TIME = 4102444800  # 2100-01-01 00:00:00 UTC, past any real event
BURST_SCHEMA = "quiz long, burst_start long, refresh_at long, submissions long"
#: A row is a burst or, with ``late_time``, a late submission.
OUTPUT_SCHEMA = f"{BURST_SCHEMA}, late_time long"
STATE_SCHEMA = "ids array<long>, times array<long>"


def _burst_step(window: int):
    def step(key, pdfs, state):
        if pd.isna(key[0]):  # end-of-input markers: they only move the watermark
            for _ in pdfs:
                pass
            return
        quiz = int(key[0])
        ids, times = (list(state.get[0]), list(state.get[1])) if state.exists else ([], [])
        watermark = state.getCurrentWatermarkMs() // 1000
        known, out = set(ids), []
        for pdf in pdfs:
            for i, t in zip(pdf["id"].tolist(), pdf["timecreated"].tolist()):
                if i in known:
                    continue
                if watermark > 0 and t < watermark:
                    out.append((quiz, None, None, None, t))
                    continue
                known.add(i)
                ids.append(i)
                times.append(t)
        order = sorted(range(len(times)), key=lambda k: (times[k], ids[k]))
        ids = [ids[k] for k in order]
        times = [times[k] for k in order]
        while times and times[0] + window < watermark:
            start = times[0]
            n = bisect.bisect_right(times, start + window)
            out.append((quiz, start, start + window, n, None))
            ids, times = ids[n:], times[n:]
        if times:
            state.update((ids, times))
            state.setTimeoutTimestamp((times[0] + window + 1) * 1000)
        elif state.exists:
            state.remove()
        if out:
            yield pd.DataFrame(out, columns=["quiz", "burst_start", "refresh_at", "submissions", "late_time"], dtype="Int64")
    return step


def quiz_bursts(log_stream: DataFrame, lateness: str = "1 day", window: int = 3600) -> DataFrame:
    """Closed bursts of quiz submissions, and late submissions, as a stream of ``OUTPUT_SCHEMA``."""
    timed = (log_stream.withColumn("event_time", F.timestamp_seconds("timecreated"))
             .withWatermark("event_time", lateness))
    # Spark drops rows with a late event time before the step. Theirs is null below the watermark, so that the step
    # sees late rows and reports them.
    seen = F.lit(None).cast("timestamp").alias("event_time", metadata=timed.schema["event_time"].metadata)
    # The filter is pushed into the scan, below the watermark, so the markers must pass it too.
    subs = (timed.filter(F.col("eventname").isin(SUBMITTED, END_OF_INPUT))
            .select(F.when(F.col("eventname") == SUBMITTED, F.col("contextinstanceid")).alias("quiz"),
                    "id", "timecreated", seen))
    return subs.groupBy("quiz").applyInPandasWithState(
        _burst_step(window), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def _late_path(out_path: str) -> str:
    return f"{out_path.rstrip('/')}_late"


def stream_quiz_refresh(spark: SparkSession, log_path: str, marker_dir: str, out_path: str, checkpoint: str,
                        lateness: str = "1 day", window: int = 3600) -> None:
    """Run the burst stream over the log and the marker folder into ``out_path``.

    Quizzes and dates of late submissions go to a folder beside it, for :func:`repaired_bursts`.
    """
    schema = SCHEMAS["logstore"]
    if not path_exists(spark, marker_dir):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(marker_dir)
    markers = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(marker_dir)
    source = table_stream(spark, log_path).unionByName(markers)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch.filter("late_time is null").drop("late_time"), out_path, batch_id)
            late = batch.filter("late_time is not null").select("quiz", utc_date("late_time").alias("late_date"))
            write_batch(late.distinct(), _late_path(out_path), batch_id)
        finally:
            batch.unpersist()

    run_to_end(quiz_bursts(source, lateness, window).writeStream.foreachBatch(write), checkpoint)


def late_quizzes(spark: SparkSession, out_path: str) -> DataFrame:
    """(quiz, late_date) of the submissions that came too late for the stream."""
    return read_batches(spark, _late_path(out_path), "quiz long, late_date date").select("quiz", "late_date").distinct()


def repaired_bursts(spark: SparkSession, log: DataFrame, out_path: str, window: int = 3600) -> DataFrame:
    """The stream's bursts, with those of quizzes that had late submissions rebuilt from the full log.

    A late submission may move every later burst of its quiz, so the whole quiz is rebuilt.
    """
    def rebuild(pdf: pd.DataFrame) -> pd.DataFrame:
        quiz, times, out, at = int(pdf["quiz"].iloc[0]), sorted(pdf["timecreated"].tolist()), [], 0
        while at < len(times):
            end = bisect.bisect_right(times, times[at] + window)
            out.append((quiz, times[at], times[at] + window, end - at))
            at = end
        return pd.DataFrame(out, columns=["quiz", "burst_start", "refresh_at", "submissions"])

    late = late_quizzes(spark, out_path).select("quiz").distinct()
    submissions = (log.filter(F.col("eventname") == SUBMITTED)
                   .select(F.col("contextinstanceid").alias("quiz"), "id", "timecreated")
                   .join(late, "quiz", "left_semi").dropDuplicates(["id"]))
    streamed = read_batches(spark, out_path, BURST_SCHEMA).select("quiz", "burst_start", "refresh_at", "submissions")
    return streamed.join(late, "quiz", "left_anti").union(submissions.groupBy("quiz").applyInPandas(rebuild, BURST_SCHEMA))


def flush_open_bursts(spark: SparkSession, marker_dir: str) -> None:
    """Declare the input ended: the markers' time closes every open burst on the next run."""
    for k in (1, 2):
        row = {f.name: None for f in SCHEMAS["logstore"].fields}
        row.update(id=-k, eventname=END_OF_INPUT, timecreated=END_OF_INPUT_TIME + k)
        marker = spark.createDataFrame([tuple(row[f.name] for f in SCHEMAS["logstore"].fields)],
                                       SCHEMAS["logstore"])
        marker.coalesce(1).write.mode("append").parquet(marker_dir)


def stream_quiz_refresh_job(spark: SparkSession, root: str, lateness: str = "1 day", window: int = 3600) -> DataFrame:
    """Stream the log, then end the input and restart, repair quizzes with late submissions, and return every burst."""
    wd = new_run_dir(spark, "quiz-refresh")
    marker, out, ckpt = (os.path.join(wd, n) for n in ("markers", "bursts", "checkpoint"))
    log_path = table_path(root, "logstore")
    stream_quiz_refresh(spark, log_path, marker, out, ckpt, lateness, window)
    flush_open_bursts(spark, marker)
    stream_quiz_refresh(spark, log_path, marker, out, ckpt, lateness, window)
    return repaired_bursts(spark, Tables(spark, root).logstore, out, window)
