"""Join of documents whose word n-grams are alike, with candidates pruned by their MinHash values.

1. Each text gets MinHash values of its five-word shingles. Texts that share all values of a band are candidates.
2. Candidates that hang together form a cluster, and the texts of a cluster meet in one task, or block by block in
   several if they are many.
3. A pair's values are compared a few at a time. As soon as the posterior probability that the pair reaches the
   threshold falls below a tolerance, it is dropped. For the pairs that are left, the similarity is computed exactly.

Tasks give out the number of links of each text and a tree that spans them, never the pairs. Copies count as one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from learnlytics.config import materialize
from learnlytics.llm.components import connected_components
from learnlytics.llm.documents import full_text, read_table

WORDS = 5
THRESHOLD = 0.8
#: A pair at the threshold shares a band with probability 1 - (1 - 0.8**6)**32, all but 6 in 100,000.
BANDS, ROWS = 32, 6
#: MinHash values compared at a time, and the posterior probability below which a pair is dropped.
STEP, TOLERANCE = 16, 1e-6
#: Texts and characters of a block; a task holds two blocks.
BLOCK_TEXTS, BLOCK_CHARS = 1000, 8_000_000

MULTIPLIERS = np.random.default_rng(11).integers(1, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
PRIME = 0x9E3779B97F4A7C15


def shingles(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of five words; fewer words are one run, no words give none."""
    words = text.split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    places = max(1, len(words) - WORDS + 1)
    with np.errstate(over="ignore"):
        runs = np.full(places, min(len(words), WORDS), np.uint64)
        for k in range(min(len(words), WORDS)):
            runs = runs * np.uint64(PRIME) + hashes[k:k + places]
            runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def minhash(hashes: np.ndarray) -> np.ndarray:
    """For each multiplier, the upper half of the lowest product with a shingle hash."""
    lowest = np.full(len(MULTIPLIERS), 2**64 - 1, np.uint64)
    with np.errstate(over="ignore"):
        for start in range(0, len(hashes), 512):
            np.minimum(lowest, (hashes[start:start + 512, None] * MULTIPLIERS).min(0), out=lowest)
    return (lowest >> np.uint64(32)).astype(np.uint32)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _bands(texts: pa.Array) -> pa.Array:
    """A key for each band of a text's MinHash values; none for a text without words."""
    factors = np.uint64(PRIME) ** np.arange(1, ROWS + 1, dtype=np.uint64)
    out = []
    for text in texts.to_pylist():
        hashes = shingles(text or "")
        if len(hashes):
            with np.errstate(over="ignore"):
                keys = (minhash(hashes).reshape(BANDS, ROWS) * factors).sum(1, dtype=np.uint64) * np.uint64(PRIME) + np.arange(BANDS, dtype=np.uint64)
                keys ^= keys >> np.uint64(31)
            out.append(keys.view(np.int64))
        else:
            out.append(np.empty(0, np.int64))
    return pa.array(out, pa.list_(pa.int64()))


def least_matches(threshold: float, tolerance: float) -> np.ndarray:
    """After each step, the fewest equal values with which a pair may still reach the threshold.

    With every similarity equally likely beforehand, m equal values of n give the posterior Beta(m + 1, n - m + 1), and
    the probability of reaching t is that of at most m hits in n + 1 trials of probability t.
    """
    least = []
    for n in range(STEP, len(MULTIPLIERS) + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        least.append(m)
    return np.array(least)


def links_within(sets: list[np.ndarray], threshold: float, tolerance: float, sides: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """For each text, the later texts that are linked to it. With ``sides`` only texts of different sides are compared."""
    least, values = least_matches(threshold, tolerance), np.stack([minhash(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    here = np.zeros(len(names), bool)
    for x in range(len(sets) - 1):
        rest = np.arange(x + 1, len(sets))
        # Texts of too different size can't reach the threshold.
        rest = rest[np.minimum(sizes[rest], sizes[x]) >= threshold * np.maximum(sizes[rest], sizes[x])]
        if sides is not None:
            rest = rest[sides[rest] != sides[x]]
        equal = np.zeros(len(rest), np.int64)
        for step, fewest in enumerate(least):
            if not len(rest):
                break
            part = slice(step * STEP, (step + 1) * STEP)
            equal += (values[rest, part] == values[x, part]).sum(1)
            rest, equal = rest[equal >= fewest], equal[equal >= fewest]
        if len(rest):
            own = flat[ends[x] - sizes[x]:ends[x]]
            here[own] = True
            common = np.array([np.count_nonzero(here[flat[ends[y] - sizes[y]:ends[y]]]) for y in rest])
            here[own] = False
            yield x, rest[common >= threshold * (sizes[rest] + sizes[x] - common)]


LINKED = "a binary, b binary, links long"


def _linked(threshold: float, tolerance: float):
    """A task over the texts of some units, ordered by unit. Gives for each text its links in the unit and a linked text."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("component", "first", "second", "block", "node", "text"))))
        out = []
        for (_, first, second), members in groupby(rows, key=lambda row: row[:3]):
            texts = {node: (block, text) for _, _, _, block, node, text in members}
            nodes = list(texts)
            sides = None if first == second else np.array([block == first for block, _ in texts.values()])
            links, root = np.zeros(len(nodes), np.int64), list(range(len(nodes)))

            def find(x: int) -> int:
                while root[x] != x:
                    root[x] = x = root[root[x]]
                return x

            if len(nodes) > 1:
                for x, others in links_within([shingles(text) for _, text in texts.values()], threshold, tolerance, sides):
                    links[x] += len(others)
                    links[others] += 1
                    for y in others.tolist():
                        low, high = sorted((find(x), find(y)))
                        root[high] = low
            out += [(node, nodes[find(k)], int(links[k])) for k, node in enumerate(nodes) if links[k]]
            if len(out) > 5000:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    def batch_of(out: list[tuple]) -> pa.RecordBatch:
        a, b, links = zip(*out)
        return pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary()), pa.array(links, pa.int64())], ["a", "b", "links"])

    return link


def find_near_duplicates(documents: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per document: its class, the number of different texts linked to its own, and whether it stays.

    Two texts are linked if they share ``threshold`` of all five-word shingles of both. A class holds equal texts and
    what is linked to them, also through others; ``class_id`` is its largest doc_id, and that document stays. Null
    text counts as empty; texts without words are linked to no other text. Rows that repeat a kept doc_id and text stay.
    """
    text = full_text("text")
    node = F.unhex(F.md5(text)).alias("node")
    coded = materialize(documents.select("doc_id", node, F.length(text).alias("chars"), _bands(text).alias("bands")))
    keys = coded.select("node", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("head"), F.max("node").alias("last")).filter("head <> last").select("key", "head")
    clusters = connected_components(keys.join(shared, "key").select(F.col("node").alias("a"), F.col("head").alias("b")))

    texts = coded.groupBy("node").agg(F.max("doc_id").alias("text_id"), F.first("chars").alias("chars"))
    members = materialize(texts.join(clusters, "node"))
    sizes = members.groupBy("component").agg(F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("chars") / BLOCK_CHARS)).cast("int").alias("blocks"))
    placed = (members.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .select("node", "text_id", "component", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .select(F.col("node").alias("member"), "text_id", "component", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")))
    units = (documents.select("doc_id", node, text.alias("text")).join(placed, F.expr("node = member and doc_id <=> text_id"))
             .select("component", "first", "second", "block", "node", "text").repartition("component", "first", "second")
             .sortWithinPartitions("component", "first", "second", "node"))
    linked = materialize(units.mapInArrow(_linked(threshold, tolerance), LINKED))

    classes = connected_components(linked.select("a", "b")).join(texts.select("node", "text_id"), "node")
    names = classes.groupBy("component").agg(F.max("text_id").alias("class_id"))
    links = linked.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))
    near = classes.join(names, "component").join(links, "node").select("node", "class_id", "n_links")
    alone = texts.select("node", "text_id").join(near, "node", "left").select(F.col("node").alias("own"), F.coalesce("class_id", "text_id").alias("class_id"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"))
    return (coded.select("doc_id", "node").join(alone, F.col("node") == F.col("own"))
            .select("doc_id", "class_id", "n_links", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"), F.lower(F.hex("node")).alias("text_md5")))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes over all documents."""
    return find_near_duplicates(read_table(spark, root, "documents"))
