"""Reading of the corpus tables and small column helpers shared by the operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``, which may be any path that Spark reads."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def full_text(column: str) -> Column:
    """The column as text, with null taken as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, to which salts are matched."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


#: Bytes of UTF-8 that belong to words, with A-Z in lower case: digits, letters and all beyond ASCII. Others become blanks.
WORD_BYTES = bytes(c if chr(c).isalnum() and c < 128 or c > 127 else 32 for c in bytes(range(256)).lower())


def words_in_parts(text: str | None, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a whole text in order, in lists from parts of about ``size`` bytes, so that no long text fills the memory."""
    data, start = (text or "").encode().translate(WORD_BYTES), 0
    while start < len(data):
        end = data.find(b" ", start + size)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end
