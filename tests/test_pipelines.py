"""Cleaning of one ETL pipeline, and the activity forecast."""

import os
import tempfile

import numpy as np
import pytest

from learnlytics.operators import pipelines
from learnlytics.operators.forecast import FOLDS, SupportVectorRegression, fit_support_vectors
from learnlytics.sources.tables import Tables
from tests.conftest import data_root


def test_clean_empties_one_pipeline_and_the_next_run_restores_it(spark):
    tables, warehouse = Tables(spark, data_root("sf0.001")), os.path.join(tempfile.mkdtemp(prefix="pipelines-"), "warehouse")

    def contents(pipeline):
        return {name: sorted(map(repr, mart.collect())) for name, mart in pipelines.pipeline_marts(spark, warehouse, pipeline).items()}

    assert contents("activity") == {}
    for pipeline in pipelines.MARTS:
        pipelines.run_pipeline(spark, tables, warehouse, pipeline)
    first = {pipeline: contents(pipeline) for pipeline in pipelines.MARTS}
    assert {pipeline: tuple(marts) for pipeline, marts in first.items()} == {p: pipelines.MARTS[p] for p in first}
    assert all(rows for marts in first.values() for rows in marts.values())
    pipelines.clean_pipeline(spark, warehouse, "activity")
    pipelines.clean_pipeline(spark, warehouse, "activity")
    assert contents("activity") == {} and contents("course_performance") == first["course_performance"]
    pipelines.run_pipeline(spark, tables, warehouse, "activity")
    assert contents("activity") == first["activity"]
    with pytest.raises(ValueError):
        pipelines.clean_pipeline(spark, warehouse, "other")


@pytest.mark.parametrize("kernel", ["linear", "rbf"])
def test_regression_follows_most_rows_and_ignores_small_errors(spark, kernel):
    rng = np.random.default_rng(2)
    x = rng.uniform(-1, 1, (600, 2))
    target = 3 * x[:, 0] + 1 + rng.uniform(-0.1, 0.1, 600)
    target[::10] += 50  # far-off rows, which would pull a fit by squares up by 5
    rows = spark.createDataFrame([(a.tolist(), float(y), k % FOLDS) for k, (a, y) in enumerate(zip(x, target))], "features array<double>, target double, fold int")
    model = fit_support_vectors(rows.repartition(3), kernel=kernel)
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "model")
    model.save(spark, path)
    assert SupportVectorRegression.load(spark, path) == model
    errors = np.abs(model.predict(x) - 3 * x[:, 0] - 1)
    assert np.median(errors) < (0.1 if kernel == "linear" else 0.3)


def test_features_without_meaning_leave_the_median(spark):
    rng = np.random.default_rng(3)
    # Each group of rows that are held out together has its own features, which say nothing about other groups.
    rows = [([float(k % FOLDS), float(rng.normal())], float(rng.choice([0, 0, 0, 5])), k % FOLDS) for k in range(400)]
    model = fit_support_vectors(spark.createDataFrame(rows, "features array<double>, target double, fold int"))
    predicted = model.predict(np.array([row[0] for row in rows]))
    assert np.abs(predicted).max() < 1
