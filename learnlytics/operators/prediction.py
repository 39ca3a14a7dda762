"""Prediction feedback counts and user-defined indicators.

A custom indicator declares the tables it needs, a per-range aggregate over the events of each
sample and a scaling to -1..1; it runs over a user-defined time split. The work is one interval
join of events to ranges on the course, then one grouped aggregate, the same plan as the
built-in indicators.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.config import ROLE_STUDENT
from learnlytics.functions.columns import SECONDS_PER_DAY, utc_day_number
from learnlytics.operators.roles import course_roster
from learnlytics.operators.timesplit import analysable_courses, assign_to_ranges
from learnlytics.sources.tables import Tables

NOT_USEFUL = "notuseful"
INCORRECTLY_FLAGGED = "incorrectlyflagged"


def prediction_feedback(models: DataFrame, predictions: DataFrame, actions: DataFrame) -> DataFrame:
    """Per model: whether it is enabled, its predictions, actions taken on them, and actions
    marked not useful or wrongly flagged.

    ``models``: ``(modelid, target, enabled)``; ``predictions``: ``(predictionid, modelid, ...)``;
    ``actions``: ``(predictionid, userid, actionname)``.
    """
    p = predictions.groupBy("modelid").agg(F.count("*").alias("predictions"))
    a = (actions.join(predictions.select("predictionid", "modelid"), "predictionid")
         .groupBy("modelid").agg(F.count("*").alias("actions"),
                                 F.count_if(F.col("actionname") == NOT_USEFUL).alias("not_useful"),
                                 F.count_if(F.col("actionname") == INCORRECTLY_FLAGGED).alias("incorrectly_flagged")))
    z = F.lit(0)
    return (models.join(p, "modelid", "left").join(a, "modelid", "left")
            .select("modelid", "target", "enabled",
                    *[F.coalesce(c, z).cast("long").alias(c)
                      for c in ("predictions", "actions", "not_useful", "incorrectly_flagged")]))


@dataclass(frozen=True)
class CustomIndicator:
    """A user's indicator: the tables it needs, an aggregate over a sample's events in a range
    (given the range length in days), and a scaling of that value to -1..1."""
    name: str
    needs: tuple[str, ...]
    aggregate: Callable[[Column], Column]
    scale: Callable[[Column, Column], Column]


def weekly_split(course: DataFrame, weeks: int = 4) -> DataFrame:
    """A user-defined time split: the first ``weeks`` weeks of each course, one range per week,
    predicting at each week's end, then the rest of the course as one range."""
    c = analysable_courses(course)
    week = F.lit(7 * SECONDS_PER_DAY)
    firsts = F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), lambda i: F.struct(
        i.alias("range_index"), (F.col("startdate") + week * i).alias("range_start"),
        F.least(F.col("startdate") + week * (i + 1), F.col("enddate")).alias("range_end")))
    rest = F.array(F.struct(F.lit(weeks).alias("range_index"),
                            F.least(F.col("startdate") + week * weeks, F.col("enddate")).alias("range_start"),
                            F.col("enddate").alias("range_end")))
    ranges = c.select("course_id", F.inline(F.concat(firsts, rest)))
    return (ranges.filter(F.col("range_end") > F.col("range_start"))
            .select("course_id", F.col("range_index").cast("int"), F.col("range_start").cast("long"),
                    F.col("range_end").cast("long"), F.col("range_end").cast("long").alias("predict_at")))


def custom_indicator(indicator: CustomIndicator, samples: DataFrame, ranges: DataFrame, events: DataFrame) -> DataFrame:
    """Value of a user's indicator per sample ``(course_id, userid)`` and range, NULL-free:
    a sample without events in a range gets the indicator's scaling of an empty aggregate."""
    ev = events.select(F.col("courseid").alias("course_id"), "userid", "timecreated")
    placed = assign_to_ranges(ev, ranges, "timecreated", "course_id")
    agg = placed.groupBy("course_id", "userid", "range_index").agg(indicator.aggregate(F.col("timecreated")).alias("_v"))
    grid = samples.join(ranges, "course_id")
    days = ((F.col("range_end") - F.col("range_start")) / F.lit(float(SECONDS_PER_DAY)))
    return (grid.join(agg, ["course_id", "userid", "range_index"], "left")
            .select("course_id", "userid", "range_index",
                    F.greatest(F.lit(-1.0), F.least(F.lit(1.0), indicator.scale(F.col("_v"), days)))
                    .cast("double").alias(indicator.name)))


# The share of a range's days on which the student did anything in the course, scaled to -1..1.
ACTIVE_DAY_SHARE = CustomIndicator(
    name="active_day_share",
    needs=("logstore", "role_assignment", "context", "course"),
    aggregate=lambda t: F.count_distinct(utc_day_number(t)),
    scale=lambda v, days: F.lit(2.0) * F.coalesce(F.try_divide(v.cast("double"), F.ceil(days)), F.lit(0.0)) - 1.0)


def custom_indicator_job(spark: SparkSession, root: str, weeks: int = 4) -> DataFrame:
    t = Tables(spark, root)
    ranges = weekly_split(t.course, weeks)
    samples = (course_roster(t.role_assignment, t.context, [ROLE_STUDENT])
               .select(F.col("courseid").alias("course_id"), "userid"))
    events = t.logstore.dropDuplicates(["id"]).filter(F.col("userid") != 0)
    return custom_indicator(ACTIVE_DAY_SHARE, samples, ranges, events)
