import random
import statistics

import pytest

from learnlytics.operators.stats import global_median, median_and_mode


@pytest.mark.parametrize("n", [1, 2, 7, 100, 1001])
def test_global_median_is_exact(spark, n):
    rng = random.Random(n)
    values = [float(rng.randint(0, 30)) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    assert global_median(df, "x") == statistics.median(values)


def test_global_median_of_nothing_is_none(spark):
    assert global_median(spark.createDataFrame([(None,)], "x double"), "x") is None


def test_grouped_median_and_mode(spark):
    df = spark.createDataFrame([(1, 3.0), (1, 1.0), (1, 3.0), (1, 2.0), (2, 5.0), (2, None)], "g int, x double")
    got = {r.g: (r.median, r.mode) for r in median_and_mode(df, ["g"], "x").collect()}
    assert got == {1: (2.5, 3.0), 2: (5.0, 5.0)}
