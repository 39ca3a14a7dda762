"""Alerts from the log stream: subscribers hear of an event that happens often enough within a time window.

Rules have ``rule_id``, ``userid``, ``eventname``, ``courseid`` (NULL: everywhere), ``frequency`` and ``timewindow`` in
seconds. Rules that watch the same share one count, and are told apart only when alerts are read.

Each micro-batch stores its new events and counts again where they can change a count: in their own stretch of time and the
next one, stretches being as long as the rule's window. Counts only grow as events come in, so the greatest count stored for
an event is the right one: late rows correct earlier results, and neither a replayed batch nor a restart loses or doubles alerts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlytics.config import materialize
from learnlytics.functions.columns import utc_date
from learnlytics.streaming.common import new_by_id, path_exists, read_batches, run_to_end, write_batch

#: What rules watch; ``scope`` is a course, or EVERYWHERE.
WATCH = ["eventname", "scope", "timewindow", "frequency"]
EVERYWHERE = -1
ALERTS = "eventname string, scope long, timewindow long, frequency long, event_id long, timecreated long, events long"


def _scoped(rules: DataFrame) -> DataFrame:
    return rules.withColumn("scope", F.coalesce(F.col("courseid"), F.lit(EVERYWHERE)).cast("long"))


def _watched(events: DataFrame, watches: DataFrame) -> DataFrame:
    """Counts per second of what is watched, with the stretch of time they are in."""
    seconds = (events.select("eventname", "timecreated", F.explode(F.array("courseid", F.lit(EVERYWHERE).cast("long"))).alias("scope"))
               .groupBy("eventname", "scope", "timecreated").agg(F.count("*").alias("n")))
    return seconds.join(watches, ["eventname", "scope"]).withColumn("stretch", F.floor(F.col("timecreated") / F.col("timewindow")))


def frequent_events(events: DataFrame, watches: DataFrame, changed: DataFrame) -> DataFrame:
    """Events at which a watched count reaches its frequency, in the stretches that ``changed`` events can alter.

    Every second is counted in its own stretch and, as a lead-in, in the next one. A window so never spans more than two
    stretches, however often an event happens.
    """
    keys = [*WATCH, "stretch"]
    touched = (_watched(changed, watches).select(*WATCH, F.explode(F.array("stretch", F.col("stretch") + 1)).alias("stretch")).distinct())
    copies = _watched(events, watches).withColumn("lead", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("stretch", F.col("stretch") + F.col("lead"))
    # The window's length differs by rule, so counts up to the second are subtracted from those up to the window's start.
    sides = copies.join(touched, keys, "left_semi").select(
        *keys, "lead", "timecreated", F.explode(F.array(
            F.struct(F.col("timecreated").alias("at"), F.col("n").alias("change"), F.lit(True).alias("own")),
            F.struct((F.col("timecreated") + F.col("timewindow")).alias("at"), (-F.col("n")).alias("change"), F.lit(False).alias("own")))).alias("s"))
    running = F.sum("s.change").over(Window.partitionBy(*keys).orderBy("s.at").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    found = sides.withColumn("events", running).filter("s.own and lead = 0 and events >= frequency").select(*WATCH, "timecreated", "events")
    named = events.select(F.col("id").alias("event_id"), "eventname", "timecreated", F.explode(F.array("courseid", F.lit(EVERYWHERE).cast("long"))).alias("scope"))
    return named.join(found, ["eventname", "scope", "timecreated"]).select(*WATCH, "event_id", "timecreated", "events")


def alert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, rules: DataFrame, warehouse: str) -> None:
    stored, alerts = os.path.join(warehouse, "watched_events"), os.path.join(warehouse, "alerts")
    watches = _scoped(rules).select(*WATCH).distinct()
    watched = (batch.select("id", "eventname", "courseid", "timecreated").filter("id is not null and timecreated is not null")
               .join(watches.select("eventname").distinct(), "eventname", "left_semi"))
    fresh = new_by_id(spark, watched, stored, batch_id).withColumn("event_date", utc_date("timecreated"))
    write_batch(fresh, stored, batch_id, ["id_block", "event_date"])
    if not path_exists(spark, stored):
        return
    events = spark.read.parquet(stored).filter(F.col("batch_id") <= batch_id)
    fresh = events.filter(F.col("batch_id") == batch_id)
    span = fresh.agg(F.min("timecreated").alias("first"), F.max("timecreated").alias("last")).first()
    if span["first"] is None:
        return
    longest = watches.agg(F.max("timewindow")).first()[0]
    near = events.filter(F.col("event_date").between(utc_date(F.lit(span["first"] - 2 * longest)), utc_date(F.lit(span["last"] + 2 * longest))))
    # Stored first, as writing a batch reads it twice.
    write_batch(materialize(frequent_events(near, watches, fresh)), alerts, batch_id)


def stream_event_alerts(spark: SparkSession, source: DataFrame, rules: DataFrame, warehouse: str, checkpoint: str) -> None:
    """Keeps the alerts under ``warehouse`` current from ``source``; resumes from ``checkpoint``, with the same rules."""
    run_to_end(source.writeStream.foreachBatch(lambda df, batch_id: alert_batch(spark, df, batch_id, rules, warehouse)), checkpoint)


def read_alerts(spark: SparkSession, rules: DataFrame, warehouse: str) -> DataFrame:
    """One row per rule and event with the number of events in the window that ends with it."""
    counts = (read_batches(spark, os.path.join(warehouse, "alerts"), ALERTS)
              .groupBy(*WATCH, "event_id", "timecreated").agg(F.max("events").alias("events")))
    subscribers = _scoped(rules).select(*WATCH, "rule_id", "userid").distinct()
    return counts.join(subscribers, WATCH).select("rule_id", "event_id", "userid", "timecreated", "events")
