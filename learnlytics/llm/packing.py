"""Packing of tokenised documents into sequences of a fixed capacity.

Documents longer than the capacity are cut into full pieces and a rest. At most two pieces of more than a third
of the capacity fit into one sequence, so those are matched greedily, each with the longest partner that fits.
Shorter pieces then go where they leave the smallest gap.

Pieces of equal length are interchangeable, so the plan is made from the number of pieces of each length alone: a
table of at most ``capacity`` rows, whatever the size of the corpus. The pieces take their places by their rank
among those of the same length.
"""

from __future__ import annotations

import json
import re
import unicodedata
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from learnlytics.config import materialize
from learnlytics.llm.documents import full_text, read_table, shuffle_partitions, tokenizer_file

CAPACITY = 2048
#: Token put after each document.
END = np.uint32(0).tobytes()
#: Words and terms of unusual texts kept with their ids in each Python worker (twice as many at most), and the longest term that is
#: kept or merged together with others.
CACHED_WORDS = 350_000
CACHED_LENGTH = 48
#: Characters whose words are looked up together; longer texts are encoded on their own.
LONG_TEXT = 12_000_000

#: Bytes of terms that are merged together; few enough for a processor's cache.
MERGED_TOGETHER = 100_000

PIECE = T.StructType([T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                      T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())])


#: Characters up to here are in composed form already, and their classes are the same in all versions of Unicode.
USUAL = [chr(c) for c in range(0x250)]
LETTERS, NUMBERS, SPACES = (re.escape("".join(c for c in USUAL if test(c))) for test in (
    lambda c: unicodedata.category(c)[0] == "L", lambda c: unicodedata.category(c)[0] == "N", lambda c: c.isspace() and not "\x1c" <= c <= "\x1f"))
#: The vocabulary's split pattern, for these characters; letters come first, as most terms are words.
TERM = re.compile(f"[{LETTERS}]+|'(?:s|t|re|ve|m|ll|d)|[{NUMBERS}]|[^{SPACES}{LETTERS}{NUMBERS}]+")
#: Characters that Python takes for white space and the vocabulary's pattern doesn't.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: What the tokenizer itself must see: other characters, capitals whose small letter is one of them or two letters, and special tokens.
UNUSUAL = re.compile("[^\\x00-\u024f]|[" + "".join(c for c in USUAL if not c.lower() <= USUAL[-1] or len(c.lower()) > 1) + "]|<\\|(?:start|end)oftext\\|>")


def _is_usual(text: str) -> bool:
    if "<|" not in text:
        try:
            text.encode("latin-1")  # faster than the search, which finds nothing in these characters
            return True
        except UnicodeEncodeError:
            pass
    return not UNUSUAL.search(text)


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if visible, else the next one from 256 on."""
    visible = [33 <= b <= 126 or 161 <= b <= 172 or b >= 174 for b in range(256)]
    return [chr(b if visible[b] else 256 + visible[:b].count(False)) for b in range(256)]


#: How a definition must normalise and split texts for the terms above to be right.
NORMALIZER = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


#: Marks a pair of tokens that is never merged.
NO_MERGE = np.int64(2**62)


class PairMerges:
    """The merges of a byte-level vocabulary, done for many terms at once.

    In each round every term merges its leftmost pair of the lowest rank, as the library does for a single term.
    """

    def __init__(self, model: dict):
        if model.get("dropout") or model.get("continuing_subword_prefix") or model.get("ignore_merges"):
            raise ValueError("this tokenizer merges pairs in another way than sequence packing does")
        vocabulary = model["vocab"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        keys = np.array([vocabulary[left] << 32 | vocabulary[right] for left, right in pairs], np.int64)
        order = np.argsort(keys)
        # Ranks stand in the upper half of a number, so that a position can be added to them.
        self.keys, self.rank = keys[order], order << 32
        self.joined = np.array([vocabulary[left + right] for left, right in pairs], np.int32)
        # Bytes come first, then the same bytes as the last one of a term.
        self.letters = np.array([vocabulary[letter + end] for end in ("", model.get("end_of_word_suffix") or "") for letter in _byte_letters()], np.int32)
        self.letter_ranks = self.ranks(np.repeat(self.letters, 512), np.tile(self.letters, 512))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[found] == keys, self.rank[found], NO_MERGE)

    def merge(self, text: np.ndarray, starts: np.ndarray, skipped: np.ndarray) -> np.ndarray:
        """For each byte of the terms that begin at ``starts`` the token that begins there, or -1; none for ``skipped`` terms."""
        out = np.full(len(text), -1, np.int32)
        sizes = np.diff(starts, append=len(text))
        letters = text.astype(np.int32)
        letters[starts + sizes - 1] += 256
        ranks = np.append(self.letter_ranks[letters[:-1] << 9 | letters[1:]], NO_MERGE)
        ranks[starts + sizes - 1] = NO_MERGE
        ids, place, active = self.letters[letters], np.arange(len(text), dtype=np.int32), ~skipped
        ids, place, ranks, sizes = *(column[np.repeat(active, sizes)] for column in (ids, place, ranks)), sizes[active]
        while len(sizes):
            lowest = np.minimum.reduceat(ranks + np.arange(len(ranks)), np.cumsum(sizes) - sizes)
            active = lowest < NO_MERGE
            if not active.all():
                kept = np.repeat(active, sizes)
                out[place[~kept]] = ids[~kept]
                ids, place, ranks, sizes = ids[kept], place[kept], ranks[kept], sizes[active]
                lowest = lowest[active] - np.cumsum(~kept)[lowest[active] & 0xFFFFFFFF]
            left = lowest & 0xFFFFFFFF
            ids[left] = self.joined[lowest >> 32]
            kept = np.ones(len(ids), bool)
            kept[left + 1] = False
            ids, place, ranks, sizes = ids[kept], place[kept], ranks[kept], sizes - 1
            left -= np.arange(len(left))
            ends = np.cumsum(sizes)
            ranks[left] = NO_MERGE
            inner = left[left + 1 < ends]
            ranks[inner] = self.ranks(ids[inner], ids[inner + 1])
            inner = left[left > ends - sizes]
            ranks[inner - 1] = self.ranks(ids[inner - 1], ids[inner])
        return out


#: Class of each usual character: 1 for letters, 2 for numbers, 0 for others that are no white space.
CLASSES = np.array([{"L": 1, "N": 2}.get(unicodedata.category(c)[0], 0) for c in USUAL], np.int8)


def _term_starts(text: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Where the terms of ``TERM`` begin in the UTF-8 bytes of usual words that begin at ``words``."""
    after = np.append(text[1:], [0]).astype(np.int16)
    kinds = CLASSES[np.where(text < 128, text, (text.astype(np.int16) & 31) << 6 | after & 63) % len(CLASSES)]
    inside = text & 192 == 128
    kinds[inside] = kinds[np.flatnonzero(inside) - 1]
    starts = np.append(True, (kinds[1:] != kinds[:-1]) | (kinds[1:] == 2)) & ~inside
    starts[words] = True
    quotes = np.flatnonzero((text == 39) & starts)
    if len(quotes):
        first = np.zeros(len(text) + 4, bool)
        first[words] = first[len(text):] = True
        padded = np.append(text, np.zeros(3, np.uint8))
        one, two = padded[quotes + 1], padded[quotes + 2]
        short = np.isin(one, list(b"stmd")) & ~first[quotes + 1]
        long = (np.isin(one, list(b"rv")) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))) & ~first[quotes + 1] & ~first[quotes + 2]
        starts[quotes[short | long] + 1] = False
        ends = np.append(quotes[short] + 2, quotes[long] + 3)
        starts[ends[ends < len(text)]] = True
    return np.flatnonzero(starts)


def _buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Borders and bytes of texts or binary values with 64-bit offsets."""
    borders = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    return borders - borders[0], np.frombuffer(values.buffers()[2] or b"", np.uint8)[borders[0]:borders[-1]]


def _binary(borders: np.ndarray, content: np.ndarray) -> pa.LargeBinaryArray:
    return pa.Array.from_buffers(pa.large_binary(), len(borders) - 1, [None, pa.py_buffer(borders), pa.py_buffer(content)])


class WordTokenizer:
    """A tokenizer that splits lower-case text into terms and drops white space.

    Terms don't depend on each other, and none goes over white space. So the distinct words of many texts are split into terms
    and merged together. Texts with unusual characters are encoded on their own, with the ids of frequent words kept.
    """

    def __init__(self, definition: str):
        rules = json.loads(definition)
        if rules["normalizer"].get("normalizers") != NORMALIZER or rules["pre_tokenizer"]["pretokenizers"][0]["pattern"] != {"Regex": SPLIT}:
            raise ValueError("this tokenizer normalises or splits texts in another way than sequence packing does")
        self.tokenizer = Tokenizer.from_str(definition)
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.merges = PairMerges(rules["model"])
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _usual(self, text: str) -> bytes:
        lower = text.lower()
        return b"".join(map(self._learned, TERM.findall(lower) if SEPARATORS.search(lower) else lower.split()))

    def _learned(self, word: str) -> bytes:
        ids = self.recent.get(word) or self.older.get(word)
        if ids is None:
            terms = [word] if word.isalpha() else TERM.findall(word)
            ids = self._merged(word) if len(terms) == 1 else b"".join([self._learned(term) for term in terms])
        if len(word) <= CACHED_LENGTH:
            if len(self.recent) >= CACHED_WORDS:
                self.older, self.recent = self.recent, {}
            self.recent[word] = ids
        return ids

    def _merged(self, term: str) -> bytes:
        spelled = term if term.isascii() and term.isalpha() else "".join([self.letters[b] for b in term.encode()])
        return array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian 32-bit integers."""
        if _is_usual(text):
            return self._usual(text)
        out = []
        for unusual, words in groupby(text.replace("\n", " ").split(" "), key=lambda word: bool(UNUSUAL.search(word))):
            part = " ".join(words)
            out.append(np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes() if unusual else self._usual(part))
        return b"".join(out)

    def _term_ids(self, terms: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Ids of each of some terms that are not empty."""
        borders, text = _buffers(terms)
        tokens = np.empty(len(text), np.int32)
        cuts = np.searchsorted(borders, np.arange(0, len(text), MERGED_TOGETHER))
        for first, last in zip(cuts, [*cuts[1:], len(terms)]):
            if first < last:
                start, end = borders[first], borders[last]
                tokens[start:end] = self.merges.merge(text[start:end], borders[first:last] - start, np.diff(borders[first:last + 1]) > CACHED_LENGTH)
        for k in np.flatnonzero(np.diff(borders) > CACHED_LENGTH).tolist():
            ids = np.frombuffer(self._merged(terms[k].as_py().decode()), np.int32)
            tokens[borders[k]:borders[k] + len(ids)] = ids
        found = tokens >= 0
        return _binary(4 * np.append(0, np.cumsum(found))[borders], tokens[found])

    def _word_ids(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """Ids of each of some usual words."""
        borders, text = _buffers(words)
        if not len(text):
            return pa.array([b""] * len(words), pa.large_binary())
        starts = np.append(_term_starts(text, borders[:-1][np.diff(borders) > 0]), len(text))
        terms = _binary(starts, text).dictionary_encode()
        ends, ids = _buffers(self._term_ids(terms.dictionary).take(terms.indices))
        return _binary(ends[np.searchsorted(starts, borders)], ids)

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of some texts; each distinct word of them is encoded once."""
        usual = [len(text) <= LONG_TEXT and _is_usual(text) and not SEPARATORS.search(text) for text in texts]
        words = pc.utf8_split_whitespace(pa.array([text.lower() if plain else "" for text, plain in zip(texts, usual)], pa.large_string()))
        coded = words.flatten().dictionary_encode()
        ids = self._word_ids(coded.dictionary).take(coded.indices)
        ends, flat = _buffers(ids)
        borders = ends[words.offsets.to_numpy()].tolist()
        return [flat[i:j].tobytes() if plain else self.encode(text) for text, plain, i, j in zip(texts, usual, borders, borders[1:])]


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``LONG_TEXT`` bytes; only one list at a time is in memory beside the array."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    borders = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // LONG_TEXT)) + 1
    for start, end in zip([0, *borders.tolist()], [*borders.tolist(), len(texts)]):
        yield [text or "" for text in texts[start:end].to_pylist()]
        pa.default_memory_pool().release_unused()


_tokenizers: dict[str, WordTokenizer] = {}


def tokenized_pieces(documents: DataFrame, capacity: int = CAPACITY, definition: str | None = None) -> DataFrame:
    """doc_id and the pieces of every whole text: number, start among the document's ids, length and checksum.

    Each document's ids are followed by id 0, so a null or empty text is one piece of length 1. ``definition`` is the
    file of a tokenizer that drops white space; only the driver opens it.
    """
    path = definition or tokenizer_file("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast((path, file.read()))

    @F.arrow_udf(T.ArrayType(PIECE))
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        name, rules = shared.value
        if name not in _tokenizers:
            _tokenizers[name] = WordTokenizer(rules)
        tokenizer = _tokenizers[name]
        for texts in batches:
            out = []
            for ids in chain.from_iterable(map(tokenizer.encode_all, _groups(texts))):
                ids += END
                out.append([{"piece": k, "start": k * capacity, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                            for k, part in enumerate(ids[i:i + 4 * capacity] for i in range(0, len(ids), 4 * capacity))])
            yield pa.array(out, pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])))

    return documents.select("doc_id", cut(full_text("text")).alias("pieces")).select("doc_id", F.inline("pieces"))


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    Rows of the result, by length and rank: (length, first rank, pieces, first sequence, offset). A row puts so many
    pieces of consecutive rank into as many consecutive sequences.
    """
    left, ranks, rows = dict(counts), dict.fromkeys(counts, 0), []
    open_: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # (first sequence, number) by gap
    sequences = 0

    def put(length: int, number: int, first: int, offset: int) -> None:
        rows.append((length, ranks[length], number, first, offset))
        ranks[length] += number
        left[length] -= number

    large = sorted((n for n in counts if 3 * n > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((n for n in large if n <= capacity - length and left[n] > (n == length)), None)
            number = left[length] if partner is None else left[length] // 2 if partner == length else min(left[length], left[partner])
            put(length, number, sequences, 0)
            if partner is not None:
                put(partner, number, sequences, length)
            open_[capacity - length - (partner or 0)].append((sequences, number))
            sequences += number
    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        gap = length
        while left[length]:
            while gap <= capacity and not open_[gap]:
                gap += 1
            if gap > capacity:
                number = -(-left[length] // (capacity // length))
                open_[capacity].append((sequences, number))
                sequences += number
                gap = capacity
            first, free = open_[gap].pop()
            number = min(free, left[length])
            if number < free:
                open_[gap].append((first + number, free - number))
            put(length, number, first, capacity - gap)
            open_[gap - length].append((first, number))
            gap = max(length, gap - length) if gap - length >= length else gap
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def ranked_by_length(pieces: DataFrame) -> DataFrame:
    """Adds ``rank``: a number from 0 without gaps among the pieces of equal length.

    One length may be very frequent, so its pieces are numbered in as many parts as there are shuffle partitions.
    """
    parts = shuffle_partitions(pieces.sparkSession)
    salted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (salted.groupBy("length", "part").agg(F.count("*").alias("size"))
             .select("length", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("earlier")))
    return (salted.withColumn("own_rank", F.row_number().over(own) - 1).join(sizes, ["length", "part"])
            .withColumn("rank", F.col("earlier") + F.col("own_rank")).drop("part", "own_rank", "earlier"))


def pack_documents(documents: DataFrame, capacity: int = CAPACITY, definition: str | None = None) -> DataFrame:
    """One row per piece with its place: ``sequence_id`` and the ``offset`` there.

    A sequence has no gaps from offset 0 to its last piece, and no document is cut unless it is longer than the
    capacity. Repeated rows are packed as often as they come.
    """
    pieces = materialize(tokenized_pieces(documents, capacity, definition))
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    keys = plan[:, 0] << 44 | plan[:, 1]

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        rank = ranks.to_numpy(zero_copy_only=False)
        row = plan[np.searchsorted(keys, lengths.to_numpy(zero_copy_only=False) << 44 | rank, side="right") - 1]
        return pa.StructArray.from_arrays([pa.array(row[:, 3] + rank - row[:, 1]), pa.array(row[:, 4])], ["sequence_id", "offset"])

    placed = ranked_by_length(pieces).withColumn("place", place("length", "rank"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"))
