"""Document fingerprints that keep a fixed share of all shingle hashes.

Every run of ``WIDTH`` characters is hashed, and the hashes below a fixed threshold are kept. The threshold
doesn't depend on the document, so the fingerprint grows with the text; the fingerprint of two joined texts is
the union of theirs (but for the few shingles at the seam); and the share of one fingerprint found in another
estimates how much of a short text a much longer one contains.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.llm.documents import full_text, read_table, shuffle_partitions

#: Characters in a shingle, a power of two.
WIDTH = 16
#: One of so many shingle hashes is kept.
SCALE = 16


def fingerprint(text: str) -> np.ndarray:
    """Sorted 32-bit hashes below 2**32 / SCALE of the text's shingles.

    A text shorter than a shingle is one shingle by itself. If no hash is low enough, the lowest one is kept, so
    that only the empty text has an empty fingerprint.
    """
    if not text:
        return np.empty(0, np.uint32)
    with np.errstate(over="ignore"):
        hashes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
        if len(hashes) < WIDTH:
            hashes = np.concatenate([hashes, np.zeros(WIDTH - len(hashes), np.uint64)])
        factor, width = 0xD6E8FEB86659FD93, 1
        while width < WIDTH:  # the hash of a run of 2n characters, from those of its halves
            hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
            factor, width = factor * factor % 2**64, 2 * width
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        low = (hashes >> np.uint64(32)).astype(np.uint32)
    kept = low[low < 2**32 // SCALE]
    return np.unique(kept) if len(kept) else low.min(keepdims=True)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The fingerprint of two documents taken together."""
    both = np.union1d(first, second)
    kept = both[both < 2**32 // SCALE]
    return kept if len(kept) else both[:1]


def resemblance(first: np.ndarray, second: np.ndarray) -> float:
    """Estimated shared part of all shingles of both texts; 1 for two empty ones."""
    common = len(np.intersect1d(first, second, assume_unique=True))
    return common / (len(first) + len(second) - common) if len(first) + len(second) else 1.0


def containment(part: np.ndarray, whole: np.ndarray) -> float:
    """Estimated part of the first text's shingles that the second one has; 1 if the first is empty."""
    return len(np.intersect1d(part, whole, assume_unique=True)) / len(part) if len(part) else 1.0


def to_string(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode()


def from_string(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u4")


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """doc_id and the fingerprint of every whole text; null counts as empty."""

    @F.arrow_udf(T.StringType())
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.array([to_string(fingerprint(t or "")) for t in texts.to_pylist()], pa.string())

    return documents.select("doc_id", sketch(full_text("text")).alias("fingerprint"))


@F.arrow_udf(T.BinaryType())
def _packed(texts: pa.Array) -> pa.Array:
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([pack(t.encode()) for t in texts.to_pylist()], pa.binary())


def neighbours_in_order(documents: DataFrame) -> DataFrame:
    """Deals documents out so that each one meets the next one by descending doc_id in its own task.

    The ids are cut into ranges of about equal numbers of documents. A range also gets the first document of the
    following range (the last range that of the first), marked ``guest``. Rows of a range come in order, with equal
    ids ordered by a hash of the text, null ids last and the guest at the end. Texts are packed for the shuffle.
    """
    spark = documents.sparkSession
    ids = documents.select(F.col("doc_id").cast("long").alias("doc_id"))
    ranges = 4 * shuffle_partitions(spark)
    cuts = ids.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)], 20 * ranges)).first()[0] if ranges > 1 else []
    cuts = sorted(set(cuts or []))
    # Range 0 holds the largest ids; null ids form the last range.
    bucket = F.when(F.col("doc_id").isNull(), len(cuts) + 1).otherwise(len(cuts) - _count_below(F.col("doc_id"), cuts)).cast("int")
    firsts = sorted(ids.groupBy(bucket.alias("bucket")).agg(F.max("doc_id")).collect(), key=lambda r: r[0])
    guests = [(first, firsts[k - 1][0]) for k, (_, first) in enumerate(firsts)]
    host = spark.createDataFrame(guests, "first_id long, host int")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), full_text("text").alias("text"))
    rows = texts.select("doc_id", bucket.alias("bucket"), F.xxhash64("text").alias("tie"), _packed("text").alias("packed"))
    # One row per range, so this broadcast is bounded by the number of ranges.
    rows = rows.join(F.broadcast(host), F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
    places = F.array(F.struct(F.col("bucket"), F.lit(False).alias("guest")), F.struct(F.col("host").alias("bucket"), F.lit(True).alias("guest")))
    return (rows.select("doc_id", "tie", "packed", F.inline(F.filter(places, lambda p: p["bucket"].isNotNull())))
            .repartition(shuffle_partitions(spark), "bucket")
            .sortWithinPartitions("bucket", "guest", F.desc_nulls_last("doc_id"), "tie"))


def _count_below(value, cuts: list[int]):
    """Number of cuts that are not above ``value``, by binary search in a constant array."""
    steps = F.array(*[F.lit(c).cast("long") for c in cuts]) if cuts else F.array().cast("array<long>")
    return F.size(F.filter(steps, lambda c: c <= value))


COMPARED = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, edited_containment double, next_containment double"


def compare_with_edited(documents: DataFrame) -> DataFrame:
    """Fingerprints of each document, of an edited copy, and their likeness to the original and the next document.

    The edited copy has the last half of the code points replaced by the first as many of the next document by
    descending doc_id. ``near_`` columns are resemblances; ``_containment`` columns say how much of the document is
    in the other text. A single document is its own next one.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, held = zstandard.ZstdDecompressor().decompress, None
        for batch in batches:
            out = []
            for bucket, guest, doc_id, packed in zip(*(batch.column(c).to_pylist() for c in ("bucket", "guest", "doc_id", "packed"))):
                if guest and held is None:
                    continue  # another document with the id of the guest that was used
                text = unpack(packed).decode()
                own = fingerprint(text)
                if held is not None:
                    _, before_id, before, sketch = held
                    half = len(before) // 2
                    edited = before[:len(before) - half] + text[:half]
                    changed = fingerprint(edited)
                    out.append((before_id, len(before), hashlib.sha256(edited.encode()).hexdigest(), to_string(sketch), to_string(changed),
                                resemblance(sketch, changed), resemblance(sketch, own), containment(sketch, changed), containment(sketch, own)))
                held = None if guest else (bucket, doc_id, text, own)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), SCHEMA.types)], SCHEMA.names)

    return neighbours_in_order(documents).mapInArrow(compare, COMPARED)


SCHEMA = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[kind]) for name, kind in (c.split() for c in COMPARED.split(", "))])


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents against those of their half-replaced copies."""
    return compare_with_edited(read_table(spark, root, "documents"))
