"""Forecasts of numbers by support-vector regression, fitted on distributed rows.

The loss ignores errors up to ``epsilon`` and grows in proportion beyond, so few far-off students don't pull the fit. Each
Newton step needs the gradient and the second derivatives of the loss, which are sums over rows: every partition adds up its
own, and only matrices of the width of the features reach the driver. An RBF kernel is taken as an explicit feature map.

How much the features may say is chosen over whole courses: students of one course are alike, so rows of the same course must
not judge a fit they belong to. The fits for all choices and folds run side by side in the same passes over the data.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.config import PREDICTION_AS_OF, materialize, new_run_dir
from learnlytics.operators.indicators import feature_matrix
from learnlytics.operators.timesplit import split_ranges
from learnlytics.sources.tables import Tables

#: The fit's corners at the edge of the ignored errors are rounded over this distance.
ROUNDING = 0.2
#: Shares of the given cost that are tried; at the last one the fit is nearly a constant.
COST_SHARES = (1.0, 0.1, 0.01, 0.001, 1e-6)
FOLDS = 4
STEPS = 40
COMPONENTS = 48


@dataclass(frozen=True)
class FeatureMap:
    """Standardised features and a constant; with ``waves``, cosines whose products approximate an RBF kernel."""

    mean: list[float]
    scale: list[float]
    waves: list[list[float]] | None
    phases: list[float] | None

    def __call__(self, features: np.ndarray) -> np.ndarray:
        x = (features - np.array(self.mean)) / np.array(self.scale)
        if self.waves is not None:
            x = np.cos(x @ np.array(self.waves) + np.array(self.phases)) * math.sqrt(2 / len(self.phases))
        return np.hstack([x, np.ones((len(x), 1))])


@dataclass(frozen=True)
class SupportVectorRegression:
    """A fitted model; ``save`` and ``load`` keep it as one line of JSON in a folder that Spark can reach."""

    features: FeatureMap
    weights: list[float]

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.features(features) @ np.array(self.weights)

    def save(self, spark: SparkSession, path: str) -> None:
        text = json.dumps({**vars(self.features), "weights": self.weights})
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> SupportVectorRegression:
        stored = json.loads(spark.read.text(path).first()[0])
        return SupportVectorRegression(FeatureMap(*[stored[n] for n in ("mean", "scale", "waves", "phases")]), stored["weights"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _loss(errors: np.ndarray, epsilon: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Loss, slope and curvature for each error: 0 up to epsilon, then a short parabola, then a line."""
    over = np.abs(errors) - epsilon
    bent = (over > 0) & (over < ROUNDING)
    loss = np.where(over <= 0, 0, np.where(bent, over ** 2 / (2 * ROUNDING), over - ROUNDING / 2))
    slope = np.sign(errors) * np.clip(over / ROUNDING, 0, 1)
    return loss, slope, bent / ROUNDING


def _summed(rows: DataFrame, part) -> np.ndarray:
    """The sum over all rows of ``part(features, target, fold)``, an array of fixed size, added up per partition first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_matrix(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False), batch.column(2).to_numpy(zero_copy_only=False))
                total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = rows.select("features", "target", "fold").mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([row.value for row in sums.orderBy("place").collect()])


def fit_support_vectors(rows: DataFrame, epsilon: float = 0.1, cost: float = 1.0, kernel: str = "rbf", seed: int = 5) -> SupportVectorRegression:
    """Fits ``target`` on the array ``features``; rows with the same ``fold`` (0 to FOLDS - 1) are held out together.

    ``cost`` weighs the errors of all rows against the size of the weights. Smaller costs are tried as well, and the one with
    the least mean absolute error on held-out folds is taken, the smaller of equal ones.
    """
    if kernel not in ("rbf", "linear"):
        raise ValueError(f"unknown kernel {kernel!r}")
    first = _summed(rows, lambda x, y, fold: np.concatenate([[len(x)], x.sum(0), (x ** 2).sum(0)]))
    if not len(first):
        raise ValueError("no rows to fit")
    number, width = first[0], len(first) // 2
    mean = first[1:width + 1] / number
    spread = np.sqrt(np.maximum(first[width + 1:] / number - mean ** 2, 0))
    rng = np.random.default_rng(seed)
    waves = rng.normal(0, math.sqrt(2 / width), (width, COMPONENTS)).tolist() if kernel == "rbf" else None
    phases = rng.uniform(0, 2 * math.pi, COMPONENTS).tolist() if kernel == "rbf" else None
    features = FeatureMap(mean.tolist(), np.where(spread > 1e-9, spread, 1).tolist(), waves, phases)

    # One model for each cost and held-out fold, and one for each cost that sees all rows.
    costs = np.repeat([cost * share for share in COST_SHARES], FOLDS + 1)
    held_out = np.tile(np.arange(-1, FOLDS), len(COST_SHARES))
    size, models = (COMPONENTS if kernel == "rbf" else width) + 1, len(costs)
    penalty = np.append(np.ones(size - 1), 0)  # the constant is free
    weights = np.zeros((models, size))

    def slopes(x, y, fold):
        z, used = features(x), fold[:, None] != held_out
        _, slope, curve = _loss(z @ weights.T - y[:, None], epsilon)
        gradient = (slope * used).T @ z
        second = np.stack([(z * c[:, None]).T @ z for c in (curve * used).T])
        return np.concatenate([gradient.ravel(), second.ravel()])

    def losses(tried):
        def part(x, y, fold):
            z, used = features(x), fold[:, None] != held_out
            return np.concatenate([(_loss(z @ w.T - y[:, None], epsilon)[0] * used).sum(0) for w in tried])

        return _summed(rows, part).reshape(len(tried), models) * costs + (tried ** 2 * penalty).sum(2) / 2

    lengths = np.array([0, *(0.5 ** np.arange(0, 12, 1.0))])
    for _ in range(STEPS):
        sums = _summed(rows, slopes)
        gradient = sums[:models * size].reshape(models, size) * costs[:, None] + weights * penalty
        second = sums[models * size:].reshape(models, size, size) * costs[:, None, None] + np.diag(penalty)
        # Where few rows lie on a bend, the curvature alone would allow endless steps.
        damping = 1e-3 * costs * number / ROUNDING
        step = -np.linalg.solve(second + damping[:, None, None] * np.eye(size), gradient[..., None])[..., 0]
        tried = weights + lengths[:, None, None] * step
        values = losses(tried)
        best = values.argmin(0)
        gained = values[0] - values[best, np.arange(models)]
        weights = tried[best, np.arange(models)]
        if (gained <= 1e-2 * np.abs(values[0])).all():
            break

    def errors(x, y, fold):
        return (np.abs(features(x) @ weights.T - y[:, None]) * (fold[:, None] == held_out)).sum(0)

    held_error = _summed(rows, errors).reshape(len(COST_SHARES), FOLDS + 1)[:, 1:].sum(1)
    best = len(COST_SHARES) - 1 - int(np.argmin(held_error[::-1]))
    return SupportVectorRegression(features, weights[best * (FOLDS + 1)].tolist())


def last_quarter_activity(t: Tables) -> DataFrame:
    """Per student sample: the indicators after three quarters of the course, and ``ln(1 + events)`` in the last quarter."""
    samples = feature_matrix(t).filter(F.col("range_index") == 2).select("sample_id", "course_id", "userid", "features")
    ranges = (split_ranges(t.course).filter(F.col("range_index") == 2).select("course_id", "range_end")
              .join(t.course.select(F.col("id").alias("course_id"), "enddate"), "course_id"))
    events = (t.logstore.select("id", F.col("courseid").alias("course_id"), "userid", "timecreated").join(ranges, "course_id")
              .filter((F.col("timecreated") > F.col("range_end")) & (F.col("timecreated") <= F.col("enddate")))
              .select("id", "course_id", "userid").distinct().groupBy("course_id", "userid").agg(F.count("*").alias("events")))
    return (samples.join(ranges, "course_id").join(events, ["course_id", "userid"], "left")
            .withColumn("target", F.log1p(F.coalesce("events", F.lit(0)).cast("double"))).drop("events")
            .withColumn("fold", F.pmod(F.xxhash64("course_id"), F.lit(FOLDS)).cast("int")))


def forecast_activity(spark: SparkSession, t: Tables, model_dir: str, as_of: int = PREDICTION_AS_OF, epsilon: float = 0.1,
                      cost: float = 1.0, kernel: str = "rbf") -> DataFrame:
    """How active each student of a running course will be in its last quarter: ``(sample_id, prediction)``.

    Learns from courses that have ended by ``as_of`` and predicts for those past three quarters. The model is stored in
    ``model_dir`` and read back before it is used.
    """
    samples = materialize(last_quarter_activity(t))
    fit_support_vectors(samples.filter(F.col("enddate") <= as_of), epsilon, cost, kernel).save(spark, model_dir)
    model = SupportVectorRegression.load(spark, model_dir)

    @F.arrow_udf("double")
    def predict(features: pa.Array) -> pa.Array:
        return pa.array(model.predict(_matrix(features)) if len(features) else [], pa.float64())

    running = samples.filter((F.col("range_end") <= as_of) & (F.col("enddate") > as_of))
    return running.select("sample_id", predict("features").alias("prediction"))


def forecast_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return forecast_activity(spark, Tables(spark, root), os.path.join(new_run_dir(spark, "activity-forecast"), "model"))
