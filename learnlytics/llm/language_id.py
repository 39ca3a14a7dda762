"""Language of texts, by a small convolutional network over their bytes.

Filters of several widths slide over a window of bytes; each filter's best match in the window goes to a softmax over
the languages. A text is cut into windows of fixed length, and their probabilities are averaged. The network is
trained with numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from learnlytics.llm.documents import full_text, read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Training windows of each language, about; one document gives one.
SAMPLE = 1500
EPOCHS = 12
UNKNOWN = "und"


class ByteNetwork:
    """Filters are kept as a table for each of their bytes, so that a match is a sum of table rows."""

    def __init__(self, labels: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.weights = [rng.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.weights += [rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(labels))).astype(np.float32), np.zeros(len(labels), np.float32)]

    def _pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Best match of each filter in each window, and where it starts."""
        best, places = [], []
        for width, table in zip(WIDTHS, self.weights):
            sums = table[0].take(windows[:, :WINDOW - width + 1], 0)
            for k in range(1, width):
                sums += table[k].take(windows[:, k:WINDOW - width + 1 + k], 0)
            places.append(sums.argmax(1))
            best.append(np.take_along_axis(sums, places[-1][:, None], 1)[:, 0])
        return np.maximum(np.concatenate(best, 1), 0), places

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.weights[-2] + self.weights[-1]
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def pair_tables(self) -> list[tuple[int, list[np.ndarray]]]:
        """The filters as sums of tables for two bytes at once (for one byte at the end of odd widths)."""
        tables = []
        for width, table in zip(WIDTHS, self.weights):
            pairs = [(table[k][:, None] + table[k + 1][None]).reshape(-1, FILTERS) for k in range(0, width - 1, 2)]
            tables.append((width, pairs + [table[-1]] * (width % 2)))
        return tables

    def predict(self, windows: np.ndarray, tables: list[tuple[int, list[np.ndarray]]] | None = None) -> np.ndarray:
        """Probabilities of the labels for rows of WINDOW bytes."""
        tables, parts = tables or self.pair_tables(), []
        for start in range(0, len(windows), 32):
            # Places come first, so that the maximum over them runs along whole rows.
            single = windows[start:start + 32].T.astype(np.intp)
            double = single[:-1] * 256 + single[1:]
            best, room = [], np.empty((2, WINDOW, single.shape[1], FILTERS), np.float32)
            for width, sums in tables:
                places = WINDOW - width + 1
                total, more = room[:, :places]
                sums[0].take(double[:places], 0, out=total, mode="clip")
                for k, table in enumerate(sums[1:], 1):
                    total += table.take((double if len(table) > 256 else single)[2 * k:2 * k + places], 0, out=more, mode="clip")
                best.append(total.max(0))
            parts.append(self._softmax(np.maximum(np.concatenate(best, 1), 0)))
        return np.concatenate(parts)

    def fit(self, windows: np.ndarray, targets: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> ByteNetwork:
        """Minimises cross entropy with Adam; only the best match of a filter in a window changes the filter."""
        rng = np.random.default_rng(seed)
        means, squares, step = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights], 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for rows in np.array_split(order, max(1, len(order) // 64)):
                part = windows[rows]
                pooled, places = self._pooled(part)
                error = self._softmax(pooled)
                error[np.arange(len(rows)), targets[rows]] -= 1
                error /= len(rows)
                back = (error @ self.weights[-2].T) * (pooled > 0)
                changes = []
                for w, (width, at) in enumerate(zip(WIDTHS, places)):
                    change = np.zeros_like(self.weights[w])
                    for k in range(width):
                        np.add.at(change[k], (np.take_along_axis(part, at + k, 1), np.arange(FILTERS)), back[:, w * FILTERS:(w + 1) * FILTERS])
                    changes.append(change)
                changes += [pooled.T @ error, error.sum(0)]
                step += 1
                for weight, change, mean, square in zip(self.weights, changes, means, squares):
                    mean += 0.1 * (change - mean)
                    square += 0.001 * (change * change - square)
                    weight -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return self


def windows_of(data: bytes) -> np.ndarray:
    """All bytes in rows of WINDOW, the last one filled with zeros."""
    rows = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth, by the checksum of its id; null ids are."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def train_language_network(documents: DataFrame, sample: int = SAMPLE) -> ByteNetwork:
    """Fits the network on labelled documents that aren't held out: about ``sample`` windows of each language.

    The sample is drawn by a hash of the id, and each window from a place in the text given by that hash. A third of
    the windows are cut short, since many texts are. Without labelled documents the network knows no language.
    """
    labelled = documents.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out(F.col("doc_id")))
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    labels = sorted(counts)
    if not labels:
        return ByteNetwork([])
    share = F.element_at(F.create_map(*[F.lit(x) for lang in labels for x in (lang, sample / counts[lang])]), F.col("lang"))
    drawn = F.xxhash64("doc_id")
    room = F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1
    rows = (labelled.filter(F.pmod(drawn, F.lit(1_000_000)) < share * 1_000_000)
            .select("lang", F.pmod(drawn, F.lit(3)).alias("third"), F.substring("text", (F.pmod(F.xxhash64(drawn), room) + 1).cast("int"), F.lit(WINDOW)).alias("window"))
            .sort("lang", "window").collect())
    rng = np.random.default_rng(3)
    cut = [r.window.encode()[:WINDOW if r.third else rng.integers(12, WINDOW)] for r in rows]
    return ByteNetwork(labels).fit(np.concatenate([windows_of(c) for c in cut]), np.array([labels.index(r.lang) for r in rows]))


PREDICTED = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("sureness", pa.float64())])


def language_function(spark: SparkSession, network: ByteNetwork):
    """A column function that gives a whole text's language, its probability, and how surely its windows are recognised.

    The sureness is the mean over the windows of their best probability, whichever language that is, so that a text in
    several languages has a high one. A text that is null or has no letter has the language ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(network)

    @F.arrow_udf(from_arrow_type(PREDICTED))
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        tables = model.pair_tables()
        for texts in batches:
            out = []
            for text in texts.to_pylist():
                if not model.labels or text is None or not any(map(str.isalpha, text)):
                    out.append({"lang_pred": UNKNOWN, "score": 0.0, "sureness": 0.0})
                    continue
                windows = windows_of(text.encode())
                chances = model.predict(windows, tables)
                # The last window counts by how full it is.
                weights = np.ones(len(windows))
                weights[-1] = np.count_nonzero(windows[-1]) / WINDOW or 1
                mean = weights @ chances / weights.sum()
                out.append({"lang_pred": model.labels[int(mean.argmax())], "score": min(1.0, float(mean.max())),
                            "sureness": min(1.0, float(weights @ chances.max(1) / weights.sum()))})
            yield pa.array(out, PREDICTED)

    return language


def identify_languages(documents: DataFrame, network: ByteNetwork | None = None) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every document; trains on the documents if no network is given."""
    network = network or train_language_network(documents)
    language = language_function(documents.sparkSession, network)
    found = documents.select("doc_id", language("text").alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.lang_pred", "found.score")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of all documents."""
    return identify_languages(read_table(spark, root, "documents"))
