"""Ranked search against scores worked out for every query and document."""

import math
import random
import re
from collections import Counter

import pytest

from learnlytics.llm import ranked_search
from learnlytics.llm.ranked_search import rank_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def plain_ranking(documents, queries, size):
    counts = [(doc, Counter(terms_of(text))) for doc, text in documents]
    holding = Counter(term for _, own in counts for term in own)
    number, total = sum(bool(own) for _, own in counts), sum(sum(own.values()) for _, own in counts)
    found = []
    for item, text in queries:
        scores = []
        for doc, own in counts:
            length = 10 + 90 * sum(own.values()) * number // total
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * length))
                        for t in set(terms_of(text)) if own[t])
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        found += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scores)[:size], 1)]
    return sorted(found, key=repr)


@pytest.mark.parametrize("at_once", [3, 1000])
def test_search_equals_all_scores(spark, monkeypatch, at_once):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
    rng = random.Random(at_once)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(3000)]
    documents = [(k, " ".join(rng.choices(words, k=rng.choice([1, 5, 30, 200])))) for k in range(400)]
    documents += [(400 + k, documents[7][1]) for k in range(30)]  # copies, whose order is by doc_id
    documents += [(900, None), (901, ""), (902, "…"), (None, documents[7][1]), (903, "ÉA éa W1, w1 " * 40_000), (7, documents[7][1])]
    queries = [(k, documents[k * 5][1]) for k in range(8)] + [(50, documents[7][1]), (51, None), (52, "no such terms"), (None, "w1 éa"), (53, "w1 W1")]
    table = spark.createDataFrame([(*d, "x", 1) for d in documents], "doc_id long, text string, length string, n long").repartition(6)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = [(r.item_id, r["rank"], r.doc_id, r.score) for r in rank_documents(table, asked).collect()]
    assert sorted(found, key=repr) == plain_ranking(documents, queries, 10)


def test_nothing_to_search(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    some = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert rank_documents(none, asked).count() == 0 and rank_documents(some, asked.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in rank_documents(some, asked).collect()] == [(1, 1, 1)]
