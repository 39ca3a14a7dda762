"""Answers to privacy requests: everything stored about the users who asked, as JSON text."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.config import new_run_dir
from learnlytics.operators.maintenance import USER_COLUMNS
from learnlytics.sources.tables import Tables

#: Tables with rows of users, and the column that says whose they are.
PERSONAL = (*USER_COLUMNS, ("user_enrolment", "userid"), ("item_comment", "userid"))


def read_export(spark: SparkSession, path: str, row_type: T.StructType) -> DataFrame:
    """An exported table as ``(user, row)``, with the columns of the row as they were."""
    return spark.read.schema(T.StructType([T.StructField("user", T.LongType()), T.StructField("row", row_type)])).json(path)


def export_user_data(spark: SparkSession, tables: dict[str, DataFrame], users: DataFrame, out_dir: str) -> DataFrame:
    """Writes the rows of ``users`` (one column of ids, repeated ones count once) and returns their number per user and table.

    Each table has a folder of gzipped JSON lines ``{"user": id, "row": {...}}`` with all columns, NULLs written out. Each user's
    lines stand together, and a user with very many rows is spread over several files. Copies of a log row are one row; they have
    the same user and id, so they meet where the lines are put in order.
    """
    ids = users.select(F.col(users.columns[0]).cast("long").alias("user")).distinct()
    counts = None
    for name, owner in PERSONAL:
        rows = tables[name]
        path = os.path.join(out_dir, name)
        found = rows.select(F.col(owner).alias("user"), "id", F.struct(*rows.columns).alias("row")).join(ids, "user", "left_semi")
        found = found.repartitionByRange("user", "id")
        if name == "logstore":
            found = found.dropDuplicates(["user", "id"])
        (found.sortWithinPartitions("user", "id").drop("id")
         .write.option("ignoreNullFields", False).json(path, compression="gzip"))
        written = (read_export(spark, path, rows.schema).groupBy(F.col("user").alias("userid"))
                   .agg(F.count("*").alias("rows")).select("userid", F.lit(name).alias("table_name"), "rows"))
        counts = written if counts is None else counts.union(written)
    return counts


def export_user_data_job(spark: SparkSession, root: str, user_ids: list[int] | None = None) -> DataFrame:
    """The data of the given users, by default of all accounts."""
    t = Tables(spark, root)
    users = t.account.select("id") if user_ids is None else spark.createDataFrame([(i,) for i in user_ids], "id long")
    return export_user_data(spark, {name: getattr(t, name) for name, _ in PERSONAL}, users, new_run_dir(spark, "user-data"))


USER_DATA_SQL = " UNION ALL ".join(
    f"SELECT {owner} AS userid, '{name}' AS table_name, count(DISTINCT id) AS rows FROM {name} WHERE {owner} IN (SELECT id FROM account) GROUP BY ALL"
    for name, owner in PERSONAL)
