"""Top-k rows per group, exact and safe for a group that holds a large share of the rows.

Each group is first cut into hash buckets; every bucket keeps its own top k, and the final
ranking runs over at most ``k * buckets`` candidates per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", buckets: int = 16, salt_cols: list[str] | None = None) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must make the order total)."""
    if k <= 0:
        return df.withColumn(rank_col, F.lit(0)).limit(0)
    salt_src = salt_cols or df.columns
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_src), F.lit(buckets)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    cand = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return cand.withColumn(rank_col, F.row_number().over(w2)).filter(F.col(rank_col) <= k)
