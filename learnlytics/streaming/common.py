"""Shared pieces of the streaming jobs: the log read as a stream, runs to the end of the
available input, and per-batch writes that a replayed micro-batch repeats exactly.

Every job writes from ``foreachBatch`` into Parquet folders partitioned by ``batch_id``
(with dynamic partition overwrite), so a micro-batch replayed after a failure replaces its
own output instead of adding to it. Progress lives in the stream's checkpoint folder; a
restart with the same folder resumes after the last committed batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.sources.tables import SCHEMAS


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, path: str, name: str = "logstore",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A platform table read as a file stream with its fixed schema.

    ``path`` is a folder that new Parquet files land in, or one Parquet file, which is then
    watched inside its folder through a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, file_name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def run_to_end(writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop; progress stays in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols=()) -> None:
    """Replace this batch's partitions under ``path``; other batches are untouched.

    An empty batch writes nothing, since a folder without data files can't be read.
    """
    if df.isEmpty():
        return
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols, "batch_id").parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows written by :func:`write_batch`, optionally only those of batches before ``before``."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch_id long")
    df = spark.read.parquet(path)
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df


def id_block(col: str = "id", block_size: int = 1 << 20):
    """Partition key grouping arriving ids into blocks, so a batch reads only its own blocks."""
    return F.floor(F.col(col) / F.lit(block_size)).cast("long")


def new_by_id(spark: SparkSession, batch: DataFrame, stored_path: str, batch_id: int,
              key: str = "id", block_size: int = 1 << 20) -> DataFrame:
    """Rows of ``batch`` whose key is in no earlier batch stored at ``stored_path``, each key once.

    The stored table is partitioned by ``id_block``; ids arrive roughly in order, so the batch
    spans few blocks, and the anti join reads only those partitions plus the Parquet row groups
    whose id range overlaps the batch. Rows written by an earlier attempt of this same batch are
    ignored, so a replay gives the same result.
    """
    batch = batch.dropDuplicates([key]).withColumn("id_block", id_block(key, block_size))
    if not path_exists(spark, stored_path):
        return batch
    bounds = batch.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if bounds["lo"] is None:
        return batch
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    stored = (spark.read.parquet(stored_path)
              .filter(F.col("id_block").between(lo // block_size, hi // block_size)
                      & F.col(key).between(lo, hi) & (F.col("batch_id") < batch_id))
              .select(key))
    return batch.join(stored, key, "left_anti")
