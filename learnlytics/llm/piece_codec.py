"""SentencePiece BPE encoding through a table of last tokens, and decoding.

In BPE with ranked merges, the encoding of every prefix of a text ends in one token that no other
segmentation shares. Walking the text once, the table stores that token for each prefix: of the
vocabulary pieces that end here (found by an Aho-Corasick automaton), the right one is the piece that
can stand after the last token of the prefix before it. The ids are then read from the end backwards.
Encoding so takes time linear in the text, whatever its length.

Two tokens can stand side by side if merging their joined text gives the same two tokens again. That
holds when at no time of the merging the symbols that meet at the border would rather merge with each
other than with their own neighbours.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.llm.documents import full_text, read_table, tokenizer_file

SPACE = "▁"
NEVER = 1 << 30
#: Words kept with their ids in each Python worker (twice as many at most), the longest word that is kept, and kept pair tests.
CACHED_WORDS = 150_000
CACHED_LENGTH = 48
CACHED_PAIRS = 300_000


class PieceModel:
    """Vocabulary and merge order of a SentencePiece BPE model with byte fallback and identity normalisation."""

    def __init__(self, model_file: str):
        lib = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = lib.get_piece_size()
        self.byte_ids = {int(lib.id_to_piece(i)[3:5], 16): i for i in range(size) if lib.is_byte(i)}
        special = {i for i in range(size) if lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i) or lib.is_byte(i)}
        self.ids = {lib.id_to_piece(i): i for i in range(size) if i not in special}
        # Rank of the merge that makes a piece; single characters are there from the start.
        by_score = sorted((i for p, i in self.ids.items() if len(p) > 1), key=lambda i: (-lib.get_score(i), i))
        self.rank = dict.fromkeys(self.ids.values(), -1) | {i: r for r, i in enumerate(by_score)}
        self.bytes = [b""] * size
        for piece, i in self.ids.items():
            self.bytes[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.byte_ids.items():
            self.bytes[i] = bytes([value])
        self.bytes[lib.unk_id()] = lib.decode([lib.unk_id()]).encode()
        self.left_edge: dict[int, list[int]] = {}
        self.right_edge: dict[int, list[int]] = {}
        for piece, i in sorted(self.ids.items(), key=lambda x: len(x[0])):
            last = self._last_merge(piece)
            if last is not None:
                left, right = last
                self.left_edge[i] = [*self.left_edge[left], i]
                self.right_edge[i] = [*self.right_edge[right], i]
            elif len(piece) == 1:
                self.left_edge[i] = self.right_edge[i] = [i]

    def _last_merge(self, piece: str) -> tuple[int, int] | None:
        """The two tokens whose merge completes ``piece``; None if merging never gives the piece, or needs no merge."""
        parts = list(piece)
        while len(parts) > 1:
            found = [(self.rank[i], k) for k in range(len(parts) - 1) if (i := self.ids.get(parts[k] + parts[k + 1])) is not None]
            if not found:
                return None
            k = min(found)[1]
            if len(parts) == 2:
                halves = self.ids.get(parts[0]), self.ids.get(parts[1])
                return halves if all(h in self.left_edge for h in halves) else None
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return None


class PieceCodec:
    """Encoder and decoder over a ``PieceModel``; one lives in each Python worker and keeps the ids of frequent words.

    Inside, the model's space mark is an ordinary space, which keeps most words in one byte a character.
    """

    def __init__(self, model: PieceModel):
        self.model = model
        self.ids = {p.replace(SPACE, " "): i for p, i in model.ids.items()}
        self.text = {i: p for p, i in self.ids.items()}
        self.length = [len(self.text.get(i, "")) for i in range(len(model.bytes))]
        self.matches = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i in model.left_edge:
            self.matches.add_word(self.text[i], i)
        self.matches.make_automaton()
        self.known = {p for p in self.ids if len(p) == 1}
        # No piece holds a space after another character, and line breaks have no piece, so words end there.
        self.words = re.compile(" +[^ \n]*|[^ \n]+|\n")
        self.fits: dict[int, bool] = {}
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def compatible(self, first: int, second: int) -> bool:
        """Whether merging the joined text of two tokens gives these two tokens."""
        ids, rank, text = self.ids, self.model.rank, self.text
        ends, starts = self.model.right_edge[first], self.model.left_edge[second]
        i = j = 0
        while True:
            absorbed_left = rank[ends[i + 1]] if i + 1 < len(ends) else NEVER
            absorbed_right = rank[starts[j + 1]] if j + 1 < len(starts) else NEVER
            joined = ids.get(text[ends[i]] + text[starts[j]])
            # Of equal merges the leftmost goes first.
            if joined is not None and rank[joined] < absorbed_left and rank[joined] <= absorbed_right:
                return False
            if absorbed_left == absorbed_right == NEVER:
                return True
            if absorbed_left <= absorbed_right:
                i += 1
            else:
                j += 1

    def _encode_known(self, word: str) -> list[int]:
        """Ids of a word whose characters all have pieces."""
        last, fits, length = [0] * (len(word) + 1), self.fits, self.length
        for end, token in self.matches.iter(word):
            end += 1
            if last[end]:
                continue
            before = last[end - length[token]]
            if before:
                pair = before << 20 | token
                good = fits.get(pair)
                if good is None:
                    if len(fits) >= CACHED_PAIRS:
                        fits.clear()
                    good = fits[pair] = self.compatible(before, token)
                if not good:
                    continue
            last[end] = token
        out, end = [], len(word)
        while end:
            token = last[end]
            out.append(token)
            end -= length[token]
        out.reverse()
        return out

    def _encode_word(self, word: str) -> list[int]:
        if self.known.issuperset(word):
            return self._encode_known(word)
        out, start = [], 0
        for k, char in enumerate(word):
            if char not in self.known:
                out += self._encode_known(word[start:k]) if k > start else []
                out += [self.model.byte_ids[b] for b in char.encode()]
                start = k + 1
        return out + (self._encode_known(word[start:]) if start < len(word) else [])

    def encode(self, text: str) -> bytes:
        """Ids of the text as 32-bit integers."""
        if not text:
            return b""
        words = self.words.findall(" " + text.replace(SPACE, " "))
        ids = list(map(self.recent.get, words))
        if None in ids:
            ids = [self._learned(word) if known is None else known for word, known in zip(words, ids)]
        return b"".join(ids)

    def _learned(self, word: str) -> bytes:
        ids = self.recent.get(word) or self.older.get(word) or array("i", self._encode_word(word)).tobytes()
        if len(word) <= CACHED_LENGTH:
            if len(self.recent) >= CACHED_WORDS:
                self.older, self.recent = self.recent, {}
            self.recent[word] = ids
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space that encoding puts first."""
        text = b"".join(map(self.model.bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


_codecs: dict[str, PieceCodec] = {}


def _codec(shared) -> PieceCodec:
    """The worker's codec for a broadcast ``(model file, model)``."""
    name, model = shared.value
    if name not in _codecs:
        _codecs[name] = PieceCodec(model)
    return _codecs[name]


def _id_lists(coded: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, coded)], dtype=np.int64) // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(coded), np.int32)))


def piece_functions(spark: SparkSession, model_file: str | None = None):
    """Three column functions: ``encode(text) -> array<int>``, ``decode(ids) -> string``, and ``code(text)``, which gives both.

    They give what the sentencepiece library gives for the same model without begin and end ids. Null text
    counts as empty and has no ids; null or empty ids decode to an empty text. Only the driver opens the model
    file; its tables (a few MB, fixed by the vocabulary) are broadcast. ``code`` needs one Python worker and one
    codec per core, where encoding and decoding one after the other need two.
    """
    path = model_file or tokenizer_file("piece_bpe_32k.model")
    shared = spark.sparkContext.broadcast((path, PieceModel(path)))

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared)
        for texts in batches:
            yield _id_lists([codec.encode(text or "") for text in texts.to_pylist()])

    @F.arrow_udf(T.StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared)
        for lists in batches:
            yield pa.array([codec.decode(ids.values.to_numpy().tolist()) if ids.is_valid else "" for ids in lists], pa.string())

    @F.arrow_udf(T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]))
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared)
        for texts in batches:
            coded = [codec.encode(text.as_py() or "") for text in texts]
            decoded = pa.array([codec.decode(np.frombuffer(ids, np.int32).tolist()) for ids in coded], pa.string())
            yield pa.StructArray.from_arrays([_id_lists(coded), decoded], ["ids", "decoded"])

    return encode, decode, code


def encode_documents(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id and ids of every whole text, and the text that the ids decode to (``decoded``)."""
    code = piece_functions(documents.sparkSession, model_file)[2]
    return documents.select("doc_id", code(full_text("text")).alias("coded")).select("doc_id", "coded.ids", "coded.decoded")


def sha256_of_ids(ids: Column) -> Column:
    """Digest of decimal ids joined by commas."""
    return F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256)


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the number of SentencePiece ids and the digests of the ids and of the text they decode to."""
    coded = encode_documents(read_table(spark, root, "documents"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), sha256_of_ids(F.col("ids")).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
