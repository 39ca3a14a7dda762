"""The prefix trie of conversations: which openings they share, how many share each, and what storing them once saves.

Conversations are sorted by their turns, so those that start alike stand together. For each neighbour the number of common
first turns is kept, in a sparse table that gives the least of any range of neighbours at once. A prefix of ``depth`` turns of
some conversation belongs to all conversations around it up to the next neighbours that share fewer turns. Two binary searches
over the table find these borders, left and right, for all prefixes of a block at once and with no memory of others.

Blocks are cut from the sorted rows by their number of turns, whatever they hold, so a very common opening spans many blocks.
Each block then gives its part of the node, and the parts are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlytics.config import materialize
from learnlytics.llm.documents import full_text, shuffle_partitions

#: Turns in a block; a longer conversation is a block of its own.
BLOCK_TURNS = 200_000
#: Bytes that stand for a turn in a conversation's key.
WIDTH = 16
NO_ENDS = hashlib.sha256().hexdigest()

PART = ("block long, node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends string")


class RangeLeast:
    """Sparse table: the least value of every range whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels, width = [values], 1
        while 2 * width <= len(values):
            self.levels.append(np.minimum(self.levels[-1][:-width], self.levels[-1][width:]))
            width *= 2

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least values of the ranges from ``first`` to ``last``, both included."""
        out = np.empty(len(first), self.levels[0].dtype)
        level = np.log2(last - first + 1).astype(int)
        for k in np.unique(level):
            some = level == k
            out[some] = np.minimum(self.levels[k][first[some]], self.levels[k][last[some] - (1 << k) + 1])
        return out

    def right_end(self, at: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The last position to the right of ``at`` up to which all values after ``at`` are at least ``bound``."""
        at = at.copy()
        for k in reversed(range(len(self.levels))):
            inside = np.flatnonzero(at + (1 << k) < len(self.levels[0]))
            at[inside[self.levels[k][at[inside] + 1] >= bound[inside]]] += 1 << k
        return at

    def left_end(self, at: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The first position to the left of ``at`` from which all later values up to ``at`` are at least ``bound``."""
        at = at.copy()
        for k in reversed(range(len(self.levels))):
            inside = np.flatnonzero(at - (1 << k) >= 0)
            at[inside[self.levels[k][at[inside] - (1 << k) + 1] >= bound[inside]]] -= 1 << k
        return at


def shared_turns(first: bytes | None, second: bytes | None) -> int:
    """The number of first turns that two keys have in common; -1 if one of them is missing."""
    if first is None or second is None:
        return -1
    size = min(len(first), len(second)) // WIDTH
    a, b = (np.frombuffer(key, f"V{WIDTH}", size) for key in (first, second))
    return int(np.argmin(np.append(a == b, False)))


def _neighbours(keys: list[bytes], lengths: np.ndarray, before: int) -> np.ndarray:
    """The number of turns that each row shares with the row before it."""
    turns = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
    starts = np.cumsum(lengths) - lengths
    shared = np.minimum(lengths, np.append(before, lengths[:-1]))
    row = np.repeat(np.arange(len(keys)), lengths)
    place = np.arange(len(row)) - starts[row]
    both = np.flatnonzero((row > 0) & (place < shared[row]))
    other = turns[starts[row[both] - 1] + place[both]]
    different = both[(turns[both] != other).any(axis=1)]
    np.minimum.at(shared, row[different], place[different])
    shared[0] = before
    return shared


def _prefix_keys(keys: list[bytes], rows: list[int], depths: list[int]) -> Iterator[bytes]:
    """Digests of prefixes, which come by row and then by depth."""
    digest, at, last = hashlib.md5(), 0, None
    for row, depth in zip(rows, depths):
        if row != last:
            digest, at, last = hashlib.md5(), 0, row
        digest.update(keys[row][WIDTH * at:WIDTH * depth])
        at = depth
        yield digest.digest()


def block_nodes(block: int, rows: list[tuple], before: int, after: int) -> pa.RecordBatch:
    """The nodes that the sorted rows (key, conv_id, bytes of each turn) have a part in.

    ``before`` and ``after`` are the turns shared with the rows around the block, -1 if there are none. A node that the
    neighbour blocks may have a part in has its prefix's digest in ``node``, and its children have it in ``parent``.
    """
    keys, ids = [key for key, _, _ in rows], np.array([i for _, i, _ in rows], np.int64)
    lengths = np.array([len(key) // WIDTH for key in keys])
    last_row = len(rows) - 1
    shared = _neighbours(keys, lengths, before)
    table = RangeLeast(shared)

    # Every prefix of the first row, and those of others that the row before doesn't have.
    first_depth = np.append(0, shared[1:] + 1)
    number = lengths - first_depth + 1
    offset = np.cumsum(number) - number
    row = np.repeat(np.arange(len(rows)), number)
    depth = np.arange(len(row)) - offset[row] + first_depth[row]
    right = table.right_end(row, depth)
    n_convs = right - row + 1
    new = (row > 0) | (depth > before)
    unfinished = ((row == 0) & (depth <= before)) | ((right == last_row) & (depth <= after))
    conv = RangeLeast(ids).least(row, right)

    above = np.flatnonzero(depth > 0)
    parent = np.full(len(row), -1)
    left = table.left_end(row[above], depth[above] - 1)
    parent[above] = offset[left] + depth[above] - 1 - first_depth[left]
    n_children = np.bincount(parent[above][new[above]], minlength=len(row))

    ends_here = np.append(shared[1:], after) < lengths
    leaves = np.append(0, np.cumsum(ends_here))

    # Bytes of a row's first turns, for each row and number of turns.
    sums = np.concatenate([np.append(0, np.cumsum(np.array(sizes, np.int64))) for _, _, sizes in rows])
    zero = np.cumsum(lengths + 1) - lengths - 1
    whole = sums[zero + lengths]
    added = np.append(0, np.cumsum(whole - sums[zero + np.maximum(shared, 0)]))
    total = np.append(0, np.cumsum(whole))
    above_bytes = sums[zero[row] + np.maximum(depth - 1, 0)]
    known = np.where(row == 0, np.maximum(before, depth - 1), depth - 1)
    distinct = added[right + 1] - added[row + 1] + whole[row] - sums[zero[row] + np.maximum(known, 0)]
    saved = total[right + 1] - total[row] - n_convs * above_bytes - distinct

    copy = np.append(False, (shared[1:] == lengths[1:]) & (lengths[1:] == lengths[:-1]))
    run_ends = np.append(np.flatnonzero(~copy)[1:], len(rows))
    run_end = run_ends[np.cumsum(~copy) - 1]
    texts: list[str | None] = [None] * len(row)
    for k in np.flatnonzero(depth == lengths[row]).tolist():
        texts[k] = ",".join(map(str, ids[row[k]:run_end[row[k]]].tolist()))
    for k in np.flatnonzero(~unfinished).tolist():
        texts[k] = hashlib.sha256(texts[k].encode()).hexdigest() if texts[k] else NO_ENDS

    node = np.full(len(row) + 1, None, object)  # one more, for the root's parent
    some = np.flatnonzero(unfinished)
    for k, digest in zip(some.tolist(), _prefix_keys(keys, row[some].tolist(), depth[some].tolist())):
        node[k] = digest
    no_parent = parent < 0
    return pa.record_batch([
        pa.array(np.full(len(row), block)), pa.array(node[:-1].tolist(), pa.binary()), pa.array(node[parent].tolist(), pa.binary()),
        pa.array(conv), pa.array(depth), pa.array(conv[parent], mask=no_parent), pa.array(n_convs), pa.array(n_children),
        pa.array(leaves[right + 1] - leaves[row]), pa.array(saved), pa.array(texts, pa.string())], [c.split()[0] for c in PART.split(", ")])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    rows, turns = [], 0
    for batch in batches:
        for row in zip(*[column.to_pylist() for column in batch.columns]):
            if rows and turns + len(row[2]) + 1 > BLOCK_TURNS:
                yield rows
                rows, turns = [], 0
            rows.append(row)
            turns += len(row[2]) + 1
    if rows:
        yield rows


def sorted_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation in the order of its turns: key, conv_id, bytes of each turn, and the number of its partition."""
    role, text = full_text("role"), full_text("text")
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    listed = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("turn"))
    none = conversations.select("conv_id", F.lit(None).cast(listed.schema["turn"].dataType).alias("turn"))
    whole = (listed.union(none).filter("conv_id is not null").groupBy("conv_id")
             .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
             .select(F.unhex(F.array_join("turns.digest", "")).alias("key"), "conv_id", F.col("turns.size").alias("sizes")))
    placed = whole.repartitionByRange(shuffle_partitions(turns.sparkSession), "key", "conv_id").sortWithinPartitions("key", "conv_id")
    return placed.withColumn("partition", F.spark_partition_id())


def _ends_digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, from pieces in order; a piece at a time is in memory."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running, names = None, None, ["node", "digest"]
        for batch in batches:
            for own, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own != node:
                    if node is not None:
                        yield pa.record_batch([pa.array([node], pa.binary()), pa.array([running.hexdigest()])], names)
                    node, running = own, hashlib.sha256(text.encode())
                else:
                    running.update(b"," + text.encode())
        if node is not None:
            yield pa.record_batch([pa.array([node], pa.binary()), pa.array([running.hexdigest()])], names)

    ordered = pieces.repartition("node").sortWithinPartitions("node", "block").select("node", "ends")
    return ordered.mapInArrow(digest, "node binary, digest string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one that all conversations share.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name further ids (conv_id), which have no turns. Turns
    go by number, a missing number first, and equal numbers in a fixed order. Null roles and texts are empty. Turns without
    conv_id belong to no conversation. No conversations at all have no nodes.

    A node is named by its smallest conversation (conv_id) and its ``depth`` in turns; its parent by that node's conversation.
    ``n_convs`` conversations start with it, it has ``n_children`` longer by one turn, and ``n_leaves`` nodes below it or the
    node itself have none. ``saved_tokens`` is what its subtree saves if each node's last turn is stored once, a byte counting
    as a token. ``ends_sha256`` is the digest of the ids of the conversations that end with it, ascending and joined by commas.
    """
    rows = materialize(sorted_conversations(turns, turns.select("conv_id").limit(0) if conversations is None else conversations))
    # Two rows of each partition, one after the other: what its first conversation shares with the one before.
    before, after, last = {}, {}, (None, None)
    edges = rows.groupBy("partition").agg(F.min("key").alias("first"), F.max("key").alias("last")).orderBy("partition")
    for edge in edges.toLocalIterator():
        before[edge.partition] = after[last[0]] = shared_turns(last[1], edge.first)
        last = edge.partition, edge.last
    shared = turns.sparkSession.sparkContext.broadcast((before, after))

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, after = shared.value
        blocks = _blocks(batches)
        block, number, previous = next(blocks, None), 0, None
        while block:
            following, partition = next(blocks, None), block[0][3]
            yield block_nodes(partition << 32 | number, [row[:3] for row in block],
                              shared_turns(previous, block[0][0]) if previous is not None else before[partition],
                              shared_turns(block[-1][0], following[0][0]) if following else after.get(partition, -1))
            block, number, previous = following, number + 1, block[-1][0]

    parts = materialize(rows.mapInArrow(nodes, PART))
    spread = parts.filter("node is not null")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    ends = _ends_digests(spread.filter("ends is not null"))
    merged = materialize(spread.groupBy("node").agg(F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *sums)
                         .join(ends, "node", "left"))
    counts = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    common = merged.join(above, "parent", "left").select("conv_id", "depth", F.col("above").alias("parent_conv_id"), *counts,
                                                         F.coalesce("digest", F.lit(NO_ENDS)).alias("ends_sha256"))
    # The top nodes have many children, which are joined block by block.
    places = spread.select(F.col("node").alias("parent"), "block").join(above, "parent")
    own = (parts.filter("node is null").join(places, ["parent", "block"], "left")
           .select("conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), *counts, F.col("ends").alias("ends_sha256")))
    return own.union(common)
