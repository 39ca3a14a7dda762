"""Ranked lexical search of all documents for a set of queries, with documents bucketed by the length of their vectors.

A document is a vector with one coordinate for each of its terms: the term's impact times the square root of its weight.
A query has the square roots of its terms' weights, so the inner product is the score. Vectors are ordered by length,
longest first, and searched in buckets:

* The product is at most the product of the lengths (Cauchy-Schwarz). A query skips a bucket whose longest vector can't
  reach the score of the query's last result so far.
* In other buckets, the query's heaviest terms are added up first. What the other terms can still add is bounded by the
  lengths of what is left of both vectors, which leaves few documents.
* These are scored again with whole numbers, which decides.

The first bucket, of the longest vectors, gives every query the score to beat; the other buckets then run at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.config import materialize
from learnlytics.llm.documents import full_text, read_table, shuffle_partitions, words_in_parts

#: Queries that are searched for at once; their terms and results so far are sent to all tasks.
QUERIES_AT_ONCE = 1000
#: Share of the documents in the first bucket.
FIRST_BUCKET = 1 / 16
#: Bounds are in floating point, so they are raised by this share before anything is left out.
SLACK = 1 + 1e-9

COUNTED = T.StructType([T.StructField("n", T.LongType()), T.StructField("terms", T.ArrayType(T.IntegerType())),
                        T.StructField("counts", T.ArrayType(T.IntegerType()))])


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values).astype(np.int32) if values else [], pa.int32()))


def term_counts(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, the number ``n`` of all terms of the whole text, and how often each term of the vocabulary occurs in it."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf(COUNTED)
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        number = shared.value.get
        for texts in batches:
            sizes, terms, counts = [], [], []
            for text in texts.to_pylist():
                size, found = 0, []
                for part in words_in_parts(text):
                    size += len(part)
                    found.append(np.array([k for k in map(number, part) if k is not None], np.int64))
                distinct, times = np.unique(np.concatenate(found), return_counts=True) if found else (np.empty(0), np.empty(0))
                sizes.append(size)
                terms.append(distinct)
                counts.append(times)
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), _lists(terms), _lists(counts)], COUNTED.names)

    return documents.select("doc_id", count(full_text("text")).alias("found")).select("doc_id", "found.*")


@dataclass(frozen=True)
class Corpus:
    """What a term's impact and weight depend on: documents with terms, all their terms, and each query term's weight."""

    documents: int
    terms: int
    weights: np.ndarray

    def impacts(self, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Saturated counts in whole numbers; long documents need more occurrences for the same impact."""
        lengths = 100 - 90 + 90 * sizes * self.documents // self.terms
        return 1_000_000_000 * counts // (1000 * counts + 8 * lengths)


def measure_corpus(counted: DataFrame, terms: int) -> Corpus:
    """The statistics over all documents; ``terms`` is the size of the vocabulary."""
    total = counted.filter("n > 0").agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holding = np.zeros(terms, np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row.term] = row["count"]
    weights = [math.floor(1000 * math.log((2 * total.documents + 2) / (2 * df + 1))) for df in holding.tolist()]
    return Corpus(total.documents, total.terms, np.array(weights, np.int64))


class Ranking:
    """The best documents of one query so far: highest score first, equal scores by document."""

    def __init__(self, least: int, size: int):
        self.least, self.size = least, size
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        best = np.lexsort((ids, -scores))[:self.size]
        self.scores, self.ids = scores[best], ids[best]
        if len(best) == self.size:
            self.least = int(self.scores[-1])


class Bucket:
    """Vectors of some documents, by term."""

    def __init__(self, batch: pa.RecordBatch, corpus: Corpus):
        columns = dict(zip(batch.schema.names, batch.columns))
        # A document without an id comes after all others of the same score.
        self.ids = columns["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
        self.lengths = columns["length"].to_numpy(zero_copy_only=False)
        per_row = np.diff(columns["terms"].offsets.to_numpy())
        terms, counts = (columns[name].flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
        rows = np.repeat(np.arange(len(per_row)), per_row)
        order = np.argsort(terms, kind="stable")
        terms, self.rows = terms[order], rows[order]
        self.impacts = corpus.impacts(counts[order], columns["n"].to_numpy(zero_copy_only=False)[self.rows])
        self.squares = corpus.weights[terms] * self.impacts.astype(float) ** 2
        self.starts = np.searchsorted(terms, np.arange(len(corpus.weights) + 1))

    def search(self, query: np.ndarray, weights: np.ndarray, ranking: Ranking) -> None:
        """Adds the documents of the bucket that belong into the ranking; the query's terms are given heaviest first."""
        own = weights[query]
        if self.lengths.max() * math.sqrt(own.sum()) * SLACK < ranking.least:
            return
        heavy = len(query) // 2 + 1
        spans = [slice(self.starts[t], self.starts[t + 1]) for t in query]

        def joined(values, some):
            return np.concatenate([values[span] for span in spans[some]])

        size, first, rest = len(self.ids), slice(None, heavy), slice(heavy, None)
        rows = joined(self.rows, first)
        gained = joined(self.impacts, first) * np.repeat(own[first], [s.stop - s.start for s in spans[first]])
        partial = np.bincount(rows, gained, size)
        left = np.sqrt(np.maximum(self.lengths ** 2 * SLACK - np.bincount(rows, joined(self.squares, first), size), 0))
        may = partial + left * math.sqrt(own[rest].sum()) >= ranking.least / SLACK
        if not may.any():
            return
        scores = np.zeros(size, np.int64)
        np.add.at(scores, rows[may[rows]], gained[may[rows]])
        for span, weight in zip(spans[rest], own[rest].tolist()):
            some = self.rows[span]
            scores[some] += weight * self.impacts[span]
        ranking.add(scores[may], self.ids[may])


def _ranked(vectors: DataFrame, queries: list[np.ndarray], corpus: Corpus, least: list[int], size: int) -> DataFrame:
    """The best documents of each query in each partition: (query, doc_id, score)."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, corpus, least))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, corpus, least = shared.value
        rankings = [Ranking(score, size) for score in least]
        for batch in batches:
            if batch.num_rows:
                bucket = Bucket(batch, corpus)
                for query, ranking in zip(queries, rankings):
                    if len(query):
                        bucket.search(query, corpus.weights, ranking)
        ids = np.concatenate([r.ids for r in rankings])
        yield pa.record_batch([pa.array(np.repeat(np.arange(len(rankings)), [len(r.ids) for r in rankings]), pa.int64()),
                               pa.array(ids, pa.int64(), mask=ids == np.iinfo(np.int64).max),
                               pa.array(np.concatenate([r.scores for r in rankings]), pa.int64())], ["query", "doc_id", "score"])

    return vectors.mapInArrow(search, "query long, doc_id long, score long")


def _best(found: DataFrame, size: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)


def _search_block(documents: DataFrame, items: list, size: int) -> DataFrame:
    spark = documents.sparkSession
    words = [{word for part in words_in_parts(item.text) for word in part} for item in items]
    vocabulary = {word: k for k, word in enumerate(sorted(set().union(*words)))}
    counted = materialize(term_counts(documents, vocabulary))
    corpus = measure_corpus(counted, len(vocabulary))
    queries = [np.array(sorted((vocabulary[w] for w in own), key=lambda t: (-corpus.weights[t], t)), np.int64) for own in words]

    @F.arrow_udf(T.DoubleType())
    def vector_length(sizes: pa.Array, terms: pa.Array, counts: pa.Array) -> pa.Array:
        per_row = np.diff(terms.offsets.to_numpy())
        impacts = corpus.impacts(counts.flatten().to_numpy().astype(np.int64), np.repeat(sizes.to_numpy(zero_copy_only=False), per_row))
        squares = corpus.weights[terms.flatten().to_numpy()] * impacts.astype(float) ** 2
        return pa.array(np.sqrt(np.bincount(np.repeat(np.arange(len(per_row)), per_row), squares, len(per_row))))

    # A document without any term of a query has length 0 and can't be a result.
    vectors = counted.withColumn("length", vector_length("n", "terms", "counts")).filter("length > 0")
    border = vectors.agg(F.percentile_approx("length", 1 - FIRST_BUCKET, 1000)).first()[0]
    if border is None:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    longest = _best(_ranked(vectors.filter(F.col("length") >= border), queries, corpus, [1] * len(queries), size), size)
    longest = materialize(longest)
    least = [1] * len(queries)
    for row in longest.filter(F.col("rank") == size).toLocalIterator():
        least[row.query] = row.score
    # Vectors of equal length, such as those of copies, are spread by document.
    others = (vectors.filter(F.col("length") < border).repartitionByRange(shuffle_partitions(spark), F.desc("length"), "doc_id")
              .sortWithinPartitions(F.desc("length")))
    best = _best(longest.drop("rank").union(_ranked(others, queries, corpus, least, size)), size)
    named = spark.createDataFrame([(k, item.item_id) for k, item in enumerate(items)], "query long, item_id long")
    return best.join(F.broadcast(named), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, queries: DataFrame, size: int = 10) -> DataFrame:
    """The ``size`` documents with the highest scores above 0 for each row (item_id, text) of ``queries``, best first.

    Equal scores are ordered by doc_id, a null id last. Terms are runs of digits, letters and characters beyond ASCII;
    only A-Z are lower-cased, and a term counts once in a query. Null and empty texts have no terms: such a document is no
    result, and such a query has none. Repeated documents are results each; repeated queries are answered each.
    Queries come in blocks of ``QUERIES_AT_ONCE``; for each block, all documents are read.
    """
    rows = queries.select(F.col("item_id").cast("long"), full_text("text").alias("text")).toLocalIterator()
    found = None
    while items := list(islice(rows, QUERIES_AT_ONCE)):
        block = _search_block(documents, items, size)
        found = block if found is None else found.union(block)
    return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long") if found is None else found


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents nearest to each benchmark item."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
