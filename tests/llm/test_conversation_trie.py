"""The conversation trie against one built turn by turn from plain dictionaries. All chat turns here are made up."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from learnlytics.llm import conversation_trie
from learnlytics.llm.conversation_trie import RangeLeast, prefix_trie, shared_turns

SCHEMA = "conv_id long, turn long, role string, text string, n_convs string, node string"


def plain_trie(sequences):
    """{(smallest member, depth): the other columns} for {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    found = {}

    def walk(prefix):
        below = [walk(child) for child in children[prefix]]
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        leaves, saved = sum(b[0] for b in below) or 1, sum(b[1] for b in below) + own
        ends = ",".join(str(c) for c in sorted(members[prefix]) if len(sequences[c]) == len(prefix))
        parent = min(members[prefix[:-1]]) if prefix else None
        found[min(members[prefix]), len(prefix)] = (parent, len(members[prefix]), len(below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
        return leaves, saved

    if sequences:
        walk(())
    return found


def as_found(trie):
    rows = trie.collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("block_turns", [5, 40, 100_000])
def test_trie_equals_a_plain_one(spark, monkeypatch, block_turns):
    monkeypatch.setattr(conversation_trie, "BLOCK_TURNS", block_turns)
    rng, sequences = random.Random(block_turns), {}
    for conv in range(-20, 300):
        turns = [(rng.choice("ua"), rng.choice(["", "hé", "text", "一"])) for _ in range(rng.choice([0, 1, 2, 3, 9]))]
        # A common opening, whole copies, and conversations that are the start of others.
        sequences[conv] = [[("u", "hi"), ("a", "ho")] + turns, [("u", "hi"), ("a", "ho"), ("u", "copy")], turns, []][rng.choice([0, 0, 1, 1, 2, 3])]
    rows = [(c, k if k else None, role or None, text or None, "x", "y") for c, turns in sequences.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in sequences], "conv_id long")
    turns = spark.createDataFrame(rows + [(None, 1, "u", "no conversation", "x", "y")], SCHEMA)
    assert as_found(prefix_trie(turns.repartition(5), ids)) == plain_trie(sequences)


def test_odd_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(empty).count() == 0
    alone = as_found(prefix_trie(empty, spark.createDataFrame([(7,)], "conv_id long")))
    assert alone == plain_trie({7: []})
    long = [("u", f"turn {k}") for k in range(3000)]
    turns = spark.createDataFrame([(c, k, *turn, "", "") for c in (1, 2) for k, turn in enumerate(long)], SCHEMA)
    trie = as_found(prefix_trie(turns))
    assert len(trie) == 3001 and trie[1, 3000][1] == 2 and trie[1, 0][4] == sum(len(text) for _, text in long)


def test_ranges_by_binary_search():
    values = np.random.default_rng(1).integers(0, 5, 200)
    table, at = RangeLeast(values), np.arange(200)
    for bound in range(6):
        right, left = table.right_end(at, np.full(200, bound)), table.left_end(at, np.full(200, bound))
        for i in range(200):
            ends = [j for j in range(i, 200) if (values[i + 1:j + 1] >= bound).all()]
            starts = [j for j in range(i + 1) if (values[j + 1:i + 1] >= bound).all()]
            assert right[i] == max(ends) and left[i] == min(starts)
    assert table.least(np.array([3, 7]), np.array([90, 7])).tolist() == [values[3:91].min(), values[7]]
    assert shared_turns(b"a" * 32, b"a" * 48) == 2 and shared_turns(b"", b"a" * 16) == 0 and shared_turns(None, b"") == -1
