"""Token counts of the sections of documents, from one encoding of each whole document.

A document is encoded once. The tokens of a byte-level vocabulary cover the text without gaps, so running
sums of their lengths give every token's span, and a sorted lookup joins the spans to the sections. A token
that crosses a border is given to one section by rule, so that section counts add up to the document's count,
which encoding the sections one by one would not give.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.llm.documents import full_text, read_table, tokenizer_file

#: Split pattern that belongs to the byte-level vocabulary files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Blanks in a row that the pattern can't match in one go, as it remembers each of them.
LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{50000,}")

SECTION = T.StructType([T.StructField("section", T.IntegerType()), T.StructField("start", T.LongType()),
                        T.StructField("end", T.LongType()), T.StructField("n_tokens", T.LongType())])


def section_of_tokens(token_ends: np.ndarray, section_ends: np.ndarray, rule: str = "first") -> np.ndarray:
    """Index of the section that gets each token.

    Tokens and sections both cover the text from 0 without gaps; the arrays hold their exclusive ends. With the
    rule "first" a token goes to the section that holds its first byte; with "most" to the one that holds most
    of its bytes, the earlier one if equal.
    """
    starts = np.concatenate([[0], token_ends[:-1]]).astype(np.int64)
    owner = np.searchsorted(section_ends, starts, side="right")
    if rule == "most":
        last = np.searchsorted(section_ends, token_ends - 1, side="right")
        for t in np.flatnonzero(last > owner):
            cuts = np.clip(section_ends[owner[t]:last[t] + 1], starts[t], token_ends[t])
            owner[t] += int(np.argmax(np.diff(cuts, prepend=starts[t])))
    elif rule != "first":
        raise ValueError(f"unknown rule {rule!r}")
    return owner


class ByteTokenizer:
    """A byte-level vocabulary with its split pattern, for texts with any number of blanks in a row."""

    def __init__(self, name: str, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.blanks = tiktoken.Encoding(f"{name} blanks", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids of the text. The pattern leaves the last of several blanks to the word after them, so long ones are cut there."""
        parts, start = [], 0
        for run in LONG_BLANKS.finditer(text):
            cut = run.end() - (run.end() < len(text))
            parts += [self.encoding.encode_to_numpy(text[start:run.start()], disallowed_special=()), self.blanks.encode_to_numpy(text[run.start():cut])]
            start = cut
        return np.concatenate([*parts, self.encoding.encode_to_numpy(text[start:], disallowed_special=())])


_encodings: dict[str, tuple[ByteTokenizer, np.ndarray]] = {}


def _encoding(shared) -> tuple[ByteTokenizer, np.ndarray]:
    """The worker's tokenizer for broadcast vocabulary lines, and the length in bytes of each token."""
    name, lines = shared.value
    if name not in _encodings:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        lengths[list(ranks.values())] = [len(token) for token in ranks]
        _encodings[name] = ByteTokenizer(name, ranks), lengths
    return _encodings[name]


def section_token_counts(documents: DataFrame, separator: str = "\n", rule: str = "first", vocabulary: str | None = None) -> DataFrame:
    """One row per document and section: its span in code points (``end`` exclusive) and its number of tokens.

    Sections are the parts of the text that end with ``separator``, which belongs to the section before it. A null
    or empty text is one empty section, and so is a text's end after a last separator. ``doc_tokens`` is the
    count of the whole document. ``vocabulary`` is a byte-level rank file; only the driver opens it.
    """
    path = vocabulary or tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        shared = documents.sparkSession.sparkContext.broadcast((path, lines.read()))

    @F.arrow_udf(T.ArrayType(SECTION))
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding, lengths = _encoding(shared)
        for texts in batches:
            offsets, starts, ends, counts, numbers = [0], [], [], [], []
            for text in texts.to_pylist():
                parts = (text or "").split(separator)
                extra = [len(separator)] * (len(parts) - 1) + [0]
                chars = np.cumsum([len(p) + e for p, e in zip(parts, extra)])
                size = len(separator.encode())
                ends_in_bytes = chars if text is None or text.isascii() else np.cumsum([len(p.encode()) + size * bool(e) for p, e in zip(parts, extra)])
                token_ends = np.cumsum(lengths[encoding.encode(text or "")])
                counts.append(np.bincount(section_of_tokens(token_ends, ends_in_bytes, rule), minlength=len(parts)) if len(token_ends) else np.zeros(len(parts), np.int64))
                starts.append(np.concatenate([[0], chars[:-1]]))
                ends.append(chars)
                numbers.append(np.arange(len(parts)))
                offsets.append(offsets[-1] + len(parts))
            flat = [pa.array(np.concatenate(x) if x else [], kind) for x, kind in ((numbers, pa.int32()), (starts, pa.int64()), (ends, pa.int64()), (counts, pa.int64()))]
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(flat, SECTION.names))

    counted = documents.select("doc_id", count(full_text("text")).alias("sections"))
    total = F.aggregate("sections", F.lit(0).cast("long"), lambda sum_, s: sum_ + s["n_tokens"])
    return counted.select("doc_id", total.alias("doc_tokens"), F.inline("sections")).select("doc_id", *SECTION.names, "doc_tokens")


def line_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_token_counts(read_table(spark, root, "documents"))
