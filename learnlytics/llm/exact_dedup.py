"""Exact duplicates through a cuckoo-filter index of text digests.

The index holds live digests. Its filter answers most lookups of new digests from two small buckets of
fingerprints; only on a hit is the stored content read and compared. Digests can be removed again, and a filter
that overflows is built anew, twice as large, from the stored digests.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.documents import full_text, read_table

SLOTS = 4
#: Moves tried before a filter counts as full.
MOVES = 200
#: Digests that a task holds while it combines the copies in its own input.
HELD = 100_000


class CuckooFilter:
    """A set of 64-bit keys with rare false hits. Each key's 16-bit fingerprint is in one of two buckets."""

    def __init__(self, buckets: int):
        self.mask = buckets - 1
        self.slots = array("H", bytes(2 * SLOTS * buckets))

    def _places(self, key: int) -> tuple[int, int, int]:
        mark = (key & 0xFFFF) or 1
        place = key >> 16 & self.mask
        return mark, place, self._other(place, mark)

    def _other(self, place: int, mark: int) -> int:
        return place ^ (mark * 0x5BD1E995 >> 5 & self.mask)

    def __contains__(self, key: int) -> bool:
        mark, first, second = self._places(key)
        return mark in self.slots[SLOTS * first:SLOTS * first + SLOTS] or mark in self.slots[SLOTS * second:SLOTS * second + SLOTS]

    def _put(self, place: int, mark: int) -> bool:
        for k in range(SLOTS * place, SLOTS * place + SLOTS):
            if not self.slots[k]:
                self.slots[k] = mark
                return True
        return False

    def add(self, key: int) -> bool:
        """False if the filter is full; one fingerprint is then missing, and the filter must be built anew."""
        mark, first, second = self._places(key)
        if self._put(first, mark) or self._put(second, mark):
            return True
        place = second
        for move in range(MOVES):
            k = SLOTS * place + move % SLOTS
            self.slots[k], mark = mark, self.slots[k]
            place = self._other(place, mark)
            if self._put(place, mark):
                return True
        return False

    def remove(self, key: int) -> None:
        """Takes out one fingerprint of a key that was added."""
        mark, *places = self._places(key)
        for place in places:
            for k in range(SLOTS * place, SLOTS * place + SLOTS):
                if self.slots[k] == mark:
                    self.slots[k] = 0
                    return


class DigestIndex:
    """Live digests with the largest id and the number of documents of each."""

    def __init__(self, buckets: int = 1024):
        self.filter = CuckooFilter(buckets)
        #: Content by the first 64 bits of the digest: [digest, largest id, documents].
        self.content: dict[int, list[list]] = {}
        self.size = 0

    def add(self, digest: bytes, doc_id: int | None, documents: int = 1) -> bool:
        """Counts documents of a digest; False if it was known."""
        key = int.from_bytes(digest[:8], "little")
        if key in self.filter:
            for entry in self.content.get(key, ()):
                if entry[0] == digest:
                    entry[1] = doc_id if entry[1] is None else entry[1] if doc_id is None else max(entry[1], doc_id)
                    entry[2] += documents
                    return False
        self.content.setdefault(key, []).append([digest, doc_id, documents])
        self.size += 1
        if not self.filter.add(key):
            self._resize()
        return True

    def _resize(self) -> None:
        buckets = self.filter.mask + 1
        full = True
        while full:
            buckets *= 2
            self.filter = CuckooFilter(buckets)
            full = not all(self.filter.add(key) for key, entries in self.content.items() for _ in entries)

    def remove(self, digest: bytes) -> list | None:
        """Takes a digest out of the index and returns its entry, or None if it isn't live."""
        key = int.from_bytes(digest[:8], "little")
        if key in self.filter:
            entries = self.content.get(key, [])
            for entry in entries:
                if entry[0] == digest:
                    entries.remove(entry)
                    if not entries:
                        del self.content[key]
                    self.filter.remove(key)
                    self.size -= 1
                    return entry
        return None

    def __iter__(self) -> Iterator[list]:
        return (entry for entries in self.content.values() for entry in entries)


GROUPS = "digest binary, keep_id long, group_size long"


def _batch(entries: list[list]) -> pa.RecordBatch:
    digests, ids, sizes = zip(*entries) if entries else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64())], ["digest", "keep_id", "group_size"])


def _combined(held: int | None):
    """A task that adds its rows to an index. With ``held``, the oldest half of a full index is given out and removed."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = DigestIndex()
        for batch in batches:
            for digest, doc_id, documents in zip(*(c.to_pylist() for c in batch.columns)):
                index.add(digest, doc_id, documents)
            if held and index.size > held:
                oldest = [entry[0] for entry, _ in zip(index, range(index.size // 2))]
                yield _batch([index.remove(digest) for digest in oldest])
        yield _batch(list(index))

    return combine


def duplicate_groups(digests: DataFrame) -> DataFrame:
    """One row per digest: the largest doc_id and the number of documents.

    Tasks first combine the copies among their own rows, so that a text with very many copies reaches the shuffle
    as a row or a few per task.
    """
    rows = digests.select("digest", F.col("doc_id").cast("long").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return rows.mapInArrow(_combined(HELD), GROUPS).repartition("digest").mapInArrow(_combined(None), GROUPS)


def mark_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: which document of its exact text stays, how many there are, and whether it is the one.

    Texts are equal if all their bytes are; null counts as empty. The largest doc_id stays; rows that repeat it are
    all marked as kept, and so are rows without an id if their text has no row with one.
    """
    digests = documents.select("doc_id", F.unhex(F.sha2(full_text("text"), 256)).alias("digest"))
    copied = duplicate_groups(digests).filter("group_size > 1").withColumnRenamed("digest", "copied")
    joined = digests.join(copied, F.col("digest") == F.col("copied"), "left")
    keep_id = F.when(F.col("copied").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicate groups over all documents."""
    return mark_duplicates(read_table(spark, root, "documents"))
