"""License notices in texts, by an exact set-similarity join of text blocks with notice templates.

A template of n words is compared with blocks of 2n words, which start every n words, so that any n words in a row lie
inside a block. A block meets a template if it holds a given share of the template's distinct words.

Few blocks are compared at all. All words are ordered by how often they occur in the whole corpus, rarest first. A block
that meets a template must hold one of the template's first words in this order (prefix filter), must have enough words of
the templates (length filter), and enough of them must be left on both sides after the first common word (positional
filter). The order changes the work, never the result.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.llm.documents import full_text, read_table, words_in_parts


@dataclass(frozen=True)
class Notice:
    """A template: a block meets it with ``least`` of its distinct words. A ``phrase`` must stand there word for word."""

    label: str
    text: str
    least: float = 0.8
    phrase: bool = False


#: Short phrases, statements of a license, and the standard notices that projects put into their files.
NOTICES = (
    Notice("cc-by", "cc by", 1, phrase=True),
    Notice("gpl", "general public license", 1, phrase=True),
    Notice("reserved", "all rights reserved", 1, phrase=True),
    Notice("mit", "under the MIT License", 1),
    Notice("apache-2.0", "under the Apache License, Version 2.0", 1),
    Notice("cc-by-nc", "under CC BY-NC", 1),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
                  "files, to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
                  "publish, distribute, sublicense, and/or sell copies of the Software"),
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License. "
                         "You may obtain a copy of the License at"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
                  "conditions are met"),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
                  "as published by the Free Software Foundation, either version 3 of the License, or any later version"),
    Notice("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                      "distributed with this file, You can obtain one at"),
)

FOUND = T.StructType([T.StructField("label", T.StringType()), T.StructField("phrase", T.BooleanType()), T.StructField("start", T.LongType()),
                      T.StructField("end", T.LongType()), T.StructField("containment", T.DoubleType())])
RESULT = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("notices", T.ArrayType(FOUND))])


def _template_words(notice: Notice) -> list[bytes]:
    return [word for part in words_in_parts(notice.text) for word in part]


def word_frequencies(documents: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """How often each of ``words`` occurs in all texts together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for part in words_in_parts(text):
                    if not words.isdisjoint(part):
                        found.update(filter(words.__contains__, part))
        yield pa.record_batch([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "number"])

    counted = documents.select(full_text("text")).mapInArrow(count, "word binary, number long")
    return {bytes(row.word): row.number for row in counted.groupBy("word").agg(F.sum("number").alias("number")).collect()}


class NoticeIndex:
    """The templates by their number of words and by the words of their prefixes; a word is known by its place in the order."""

    def __init__(self, notices: tuple[Notice, ...], frequencies: dict[bytes, int]):
        words = {word for notice in notices for word in _template_words(notice)}
        self.order = {word: k for k, word in enumerate(sorted(words, key=lambda w: (frequencies.get(w, 0), w)))}
        # One more place than words, so that foreign words, numbered -1, find False at the end.
        self.rare = np.zeros(len(words) + 1, bool)
        self.groups: dict[int, tuple[np.ndarray, dict[int, list]]] = {}
        by_length = defaultdict(list)
        for notice in notices:
            sequence = [self.order[word] for word in _template_words(notice)]
            by_length[len(sequence)].append((notice, sequence, sorted(set(sequence))))
        for length, templates in by_length.items():
            starts, index = np.zeros(len(words) + 1, bool), defaultdict(list)
            for notice, sequence, distinct in templates:
                needed = math.ceil(notice.least * len(distinct) - 1e-9)
                for position, word in enumerate(distinct[:len(distinct) - needed + 1]):
                    starts[word] = True
                    index[word].append((notice, sequence, distinct, needed, position))
            self.rare |= starts
            self.groups[length] = starts, index

    def numbered(self, text: str | None) -> np.ndarray:
        """Each word's place in the order, -1 for words of no template."""
        parts = [np.array([*map(self.order.get, part, repeat(-1))], np.int32) for part in words_in_parts(text)]
        return np.concatenate(parts) if parts else np.empty(0, np.int32)

    def find(self, numbers: np.ndarray) -> Iterator[tuple]:
        """(label, phrase, start, end, containment) of each phrase, and of each block that meets another template."""
        if not self.rare[numbers].any():
            return
        for length, (starts, index) in self.groups.items():
            at = np.flatnonzero(starts[numbers]) // length
            for block in np.unique(np.concatenate([at, np.maximum(at - 1, 0)])).tolist():
                words = numbers[block * length:(block + 2) * length]
                known = np.unique(words[words >= 0]).tolist()
                seen = set()
                for place, word in enumerate(known):
                    for notice, sequence, distinct, needed, position in index.get(word, ()):
                        if id(sequence) in seen:
                            continue
                        seen.add(id(sequence))
                        if min(len(distinct) - position, len(known) - place) < needed:
                            continue
                        common = len(set(distinct).intersection(known))
                        if common < needed:
                            continue
                        if not notice.phrase:
                            yield notice.label, False, block * length, block * length + len(words), common / len(distinct)
                            continue
                        listed = words.tolist()
                        for k in range(length):
                            if listed[k:k + length] == sequence:
                                yield notice.label, True, block * length + k, block * length + k + length, 1.0


def find_notices(documents: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """The documents with ``n_words`` and ``notices``: label, phrase, start, end (in words from 0, exclusive) and containment.

    Words are runs of digits, letters and characters beyond ASCII; only A-Z are lower-cased. A phrase is listed once for each
    place where its words stand in a row, another template once for each block that meets it. Null text counts as empty and has
    no words. Repeated rows are searched each. Columns that have these names already are replaced; all others stay.
    """
    words = {word for notice in notices for word in _template_words(notice)}
    shared = documents.sparkSession.sparkContext.broadcast(NoticeIndex(notices, word_frequencies(documents, words)))

    @F.arrow_udf(RESULT)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = shared.value
        for texts in batches:
            out = []
            for text in texts.to_pylist():
                numbers = index.numbered(text)
                out.append({"n_words": len(numbers), "notices": [dict(zip(FOUND.names, row)) for row in index.find(numbers)]})
            yield pa.array(out, pa.struct([("n_words", pa.int64()), ("notices", pa.list_(pa.struct([
                ("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("end", pa.int64()), ("containment", pa.float64())])))]))

    others = [F.col(f"`{name}`") for name in documents.columns if name not in RESULT.names]
    return documents.select(*others, search(full_text("text")).alias("_found")).select(*others, "_found.n_words", "_found.notices")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, the places of the short phrases, and the labels of all notices that it holds."""
    found = find_notices(read_table(spark, root, "documents").select("doc_id", "text"))
    phrases = F.filter("notices", lambda notice: notice["phrase"])
    starts = F.transform(phrases, lambda notice: notice["start"])

    def labels(notices):
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(notices, lambda notice: notice["label"]))))

    best = F.array_max(F.transform("notices", lambda notice: notice["containment"]))
    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("notices")).alias("labels"),
                        F.coalesce(best, F.lit(0.0)).alias("score"))
