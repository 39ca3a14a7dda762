"""Per-group statistics: central tendency, dispersion, correlation and normal density.

Medians and modes are computed from per-value counts and a running sum, so no group's values
are ever gathered into one buffer; all other moments are ordinary partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlytics.config import materialize


def median_and_mode(df: DataFrame, by: list[str], col: str) -> DataFrame:
    """Per group: exact median (mean of the middle two) and mode (ties to the smallest value)."""
    x = df.filter(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*by).orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.withColumn("_cum", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(Window.partitionBy(*by)))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    return x.groupBy(*by).agg(
        ((F.min(F.when(F.col("_cum") >= lo, F.col(col))).cast("double")
          + F.min(F.when(F.col("_cum") >= hi, F.col(col))).cast("double")) / 2).alias("median"),
        F.min_by(F.col(col), F.struct((-F.col("_c")).alias("c"), F.col(col).alias("v"))).cast("double").alias("mode"))


def global_median(df: DataFrame, col: str, partitions: int | None = None) -> float | None:
    """Exact median (mean of the middle two) of a whole column, without one task holding it.

    Distinct values with their counts are range-partitioned and sorted; running counts inside
    each partition plus the totals of earlier partitions (one small row per partition) give
    every value's global position, and only the one or two middle values reach the driver.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("_c"))
    ranged = (counts.repartitionByRange(n_parts, col).sortWithinPartitions(col)
              .withColumn("_part", F.spark_partition_id()))
    ranged = materialize(ranged)
    totals = sorted((r["_part"], r["t"]) for r in ranged.groupBy("_part").agg(F.sum("_c").alias("t")).collect())
    n = sum(t for _, t in totals)
    if n == 0:
        return None
    offsets, running = [], 0
    for part, t in totals:
        offsets.append((part, running))
        running += t
    off = spark.createDataFrame(offsets, "_part int, _off long")
    w = Window.partitionBy("_part").orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (ranged.join(F.broadcast(off), "_part")
              .withColumn("_cum", F.col("_off") + F.sum("_c").over(w)))
    lo, hi = (n + 1) // 2, n // 2 + 1
    picked = placed.agg(F.min(F.when(F.col("_cum") >= lo, F.col(col))).alias("lo"),
                        F.min(F.when(F.col("_cum") >= hi, F.col(col))).alias("hi")).first()
    return (float(picked["lo"]) + float(picked["hi"])) / 2


def global_mode(df: DataFrame, col: str):
    """Most frequent value of a whole column (ties to the smallest), by a partial aggregate over
    per-value counts."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("_c"))
    return counts.agg(F.min_by(F.col(col), F.struct((-F.col("_c")).alias("c"), F.col(col).alias("v")))).first()[0]


def central_tendency(df: DataFrame, by: list[str], col: str) -> DataFrame:
    """Mean, median and mode per group; NULL values are left out, an empty group has no row."""
    means = df.filter(F.col(col).isNotNull()).groupBy(*by).agg(
        F.count("*").alias("n"), F.avg(F.col(col).cast("double")).alias("mean"))
    return means.join(median_and_mode(df, by, col), by)


def dispersion(df: DataFrame, by: list[str], col: str) -> DataFrame:
    """Sample and population deviation, population variance and centred sum of squares."""
    x = F.col(col).cast("double")
    return df.filter(F.col(col).isNotNull()).groupBy(*by).agg(
        F.stddev_samp(x).alias("stddev_sample"), F.stddev_pop(x).alias("stddev_population"),
        F.var_pop(x).alias("variance_population"), (F.var_pop(x) * F.count("*")).alias("sum_squares"))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation as an aggregate; NULL when either deviation is 0."""
    den = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(den > 0, F.covar_pop(x, y) / den)


def gaussian_density(df: DataFrame, by: list[str], col: str) -> DataFrame:
    """Each row's normal density under its group's mean and sample deviation."""
    x = F.col(col).cast("double")
    m = df.filter(F.col(col).isNotNull()).groupBy(*by).agg(F.avg(x).alias("_mu"), F.stddev_samp(x).alias("_s"))
    j = df.join(m, by)
    dens = F.when(F.col("_s") > 0, F.exp(-F.pow(x - F.col("_mu"), 2) / (2 * F.pow(F.col("_s"), 2)))
                  / (F.col("_s") * F.sqrt(F.lit(2 * 3.141592653589793))))
    return j.withColumn("density", dens).drop("_mu", "_s")
