"""Labelled datasets and external tables: delimited files of features and a target, one
sample per file labelled by its folder, and partitioned JDBC reads of platform tables.
"""

from __future__ import annotations

import csv
import io
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def split_fields(text: Column, sep: str = ",") -> Column:
    """The fields of a delimited record; those in double quotes may hold separators, line breaks and doubled quotes."""

    @F.arrow_udf("array<string>")
    def split(records: pa.Array) -> pa.Array:
        csv.field_size_limit(2 ** 31 - 1)
        return pa.array([next(csv.reader(io.StringIO(record, newline=""), delimiter=sep), None) or [""] for record in records.to_pylist()],
                        pa.list_(pa.string()))

    return split(text)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``(file, header, record)``: the records of delimited text files, whose quoted fields may hold line breaks.

    Large files are read in blocks by many tasks. Whether a line begins inside a quoted field depends on the number of quotes
    before it, so quotes are counted per block first, and the counts of a file's blocks are added up. Lines of one record are
    then put together again, also across blocks. ``header`` marks the first record of each file. Empty lines are no records.
    """
    meta = F.col("_metadata")
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(meta["file_path"].alias("file"), meta["file_block_start"].alias("block"),
                     F.monotonically_increasing_id().alias("line"), F.col("value")))
    in_block = Window.partitionBy("file", "block").orderBy("line")
    odd = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2
    # Parity of the quotes in the block before each line.
    lines = (lines.withColumn("odd", odd).withColumn("place", F.row_number().over(in_block))
             .withColumn("before", (F.sum("odd").over(in_block) - F.col("odd")) % 2))
    # Per block, its parity, and the last line that begins a record if the block begins outside or inside a quoted field.
    blocks = lines.groupBy("file", "block").agg((F.sum("odd") % 2).alias("odd"),
                                                F.max(F.when(F.col("before") == 0, F.col("place"))).alias("outside"),
                                                F.max(F.when(F.col("before") == 1, F.col("place"))).alias("inside"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = F.when(F.col("entered") == 0, F.col("outside")).otherwise(F.col("inside"))
    blocks = (blocks.withColumn("entered", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
              .withColumn("last", F.when(last.isNotNull(), F.struct("block", last.alias("place"))))
              .select("file", "block", "entered", F.last("last", ignorenulls=True).over(earlier).alias("open")))
    begins = F.col("before") == F.col("entered")
    own = F.last(F.when(begins, F.struct("block", "place")), ignorenulls=True).over(in_block)
    placed = (lines.join(blocks, ["file", "block"]).withColumn("begins", begins)
              .withColumn("record", F.coalesce(own, F.col("open"))))
    whole = F.col("begins") & (F.col("odd") == 0)
    single = placed.filter(whole).select("file", "record", F.col("value").alias("text"))
    parts = F.array_sort(F.collect_list(F.struct("block", "place", "value")))
    joined = placed.filter(~whole).groupBy("file", "record").agg(F.array_join(parts["value"], "\n").alias("text"))
    first = (F.col("record.block") == 0) & (F.col("record.place") == 1)
    return (single.union(joined).select("file", first.alias("header"), F.regexp_replace("text", "\r\\z", "").alias("record"))
            .filter(F.col("record") != ""))


def read_labeled_csv(spark: SparkSession, path: str, n_features: int, header: bool = True, sep: str = ",") -> DataFrame:
    """One row per record: the first ``n_features`` fields as text, and the field after them as ``target``.

    An empty field is '', never NULL, and further fields are passed over. Fields in double quotes may hold separators, line
    breaks and doubled quotes. With ``header``, the first record of each file is none. A record with too few fields ends the
    job with an error that shows it.
    """
    records = read_records(spark, path)
    if header:
        records = records.filter(~F.col("header"))
    split = records.select("record", split_fields(F.col("record"), sep).alias("fields"))
    too_few = F.raise_error(F.concat(F.lit(f"expected at least {n_features + 1} fields: "), F.col("record")))
    whole = F.when(F.size("fields") > n_features, F.col("fields")).otherwise(too_few.cast("array<string>"))
    return split.select(whole.alias("fields")).select(F.slice("fields", 1, n_features).alias("features"), F.get("fields", F.lit(n_features)).alias("target"))


def read_labeled_files(spark: SparkSession, root: str) -> DataFrame:
    """One sample per file that lies directly in a folder of ``root``: the folder's name as ``label``, ``file`` and its ``text``.

    Files deeper down or in the root itself are no samples. The text is the whole content, '' for an empty file. Files whose
    names begin with a dot or underline are left out, as in all reads of folders.
    """
    found = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/*/*")
    plain = F.regexp_replace("path", "^[a-z0-9]+:(//[^/]*)?", "")
    texts = found.select(plain.alias("path"), F.decode("content", "UTF-8").alias("text"))
    # Spark plans no reads of empty files; its listing has them.
    listed = spark.createDataFrame([(unquote(urlsplit(path).path),) for path in found.inputFiles()], "path string")
    empty = listed.join(found.select(plain.alias("path")), "path", "left_anti").select("path", F.lit("").alias("text"))
    parts = F.filter(F.split("path", "/"), lambda part: part != "")
    depth = len([part for part in urlsplit(root).path.split("/") if part]) + 2
    return texts.union(empty).filter(F.size(parts) == depth).select(F.element_at(parts, -2).alias("label"), F.element_at(parts, -1).alias("file"), "text")


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
                    num_partitions: int, properties: dict | None = None, prefix: str = "") -> DataFrame:
    """A platform table read from its database in ``num_partitions`` parallel range queries on
    ``partition_column`` (an id). ``prefix`` precedes the physical names of the tables."""
    return spark.read.jdbc(url, f"{prefix}{table}", column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties or {})


def select_columns(df: DataFrame, keep=None, drop_positions=None) -> DataFrame:
    """Keep columns by name, in the dataset's order rather than the request's; or drop by position."""
    if keep is not None:
        wanted = set(keep)
        return df.select(*[f"`{c}`" for c in df.columns if c in wanted])
    if drop_positions is not None:
        gone = set(drop_positions)
        return df.select(*[f"`{c}`" for i, c in enumerate(df.columns) if i not in gone])
    return df


def to_numeric(df: DataFrame, cols, placeholder: float | None = None) -> DataFrame:
    """Numeric text becomes a double; anything else becomes ``placeholder``. The pattern guard
    keeps texts such as ``1d`` or ``NaN``, which a plain cast would accept, out."""
    pattern = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
    out = df
    for c in cols:
        text = F.col(c).cast("string")
        out = out.withColumn(c, F.when(text.rlike(pattern), F.trim(text).try_cast(T.DoubleType()))
                             .otherwise(F.lit(placeholder).cast("double")))
    return out


def map_rows(df: DataFrame, fn, schema=None) -> DataFrame:
    """Apply a user's function to every row.

    ``fn`` is either a function from DataFrame columns to a DataFrame (built from column
    expressions, which stays in the JVM) or, with ``schema``, a function from a pandas
    DataFrame to a pandas DataFrame, run on Arrow batches with ``mapInPandas``.
    """
    if schema is None:
        return df.transform(fn)

    def batches(it):
        for pdf in it:
            yield fn(pdf)
    return df.mapInPandas(batches, schema)
