"""Secrets in texts, found through a trigram index of the texts.

Each rule's pattern gives a Boolean query: every match must hold all trigrams of one of some sets of literal text. The
postings of these trigrams, intersected, leave few documents in which the pattern itself is tried. A pattern with no
such text, like a run of hexadecimal digits, is tried on all documents.
"""

from __future__ import annotations

import re._constants as ops
import re._parser as parser
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.documents import full_text, read_table


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds leftmost matches that don't overlap; a match counts if ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


#: In the order in which spans with the same start are listed.
RULES = (
    Rule("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # Runs of 32 or more at once: the same matches as of all runs, with the short ones dropped.
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)

#: A pattern with more ways to write its literal text than this is tried on all documents.
WAYS = 64
#: Elements of an array that are worked on together.
CHUNK = 256
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _literals(parsed) -> list[list[str]]:
    """The ways in which a pattern can match, each as its runs of literal text; "" separates the runs."""
    ways = [[""]]
    for op, value in parsed:
        if op is ops.LITERAL:
            then = [[chr(value)]]
        elif op is ops.SUBPATTERN:
            then = _literals(value[-1])
        elif op is ops.BRANCH:
            then = [way for branch in value[1] for way in _literals(branch)]
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[:2] == (0, 1) and all(o is ops.LITERAL for o, _ in value[2]):
            then = [[""], *_literals(value[2])]
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and value[0]:
            then = [[*way, "", ""] for way in _literals(value[2])]
        else:
            then = [["", "", ""]]  # anything, or nothing
        ways = [[*a[:-1], a[-1] + b[0], *b[1:]] for a in ways for b in then]
        if len(ways) > WAYS:
            return [["", ""]]
    return ways


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams of which every match has at least one in full; None if some match needs none."""
    ways = {frozenset(run[i:i + 3].lower() for run in way for i in range(len(run) - 2)) for way in _literals(parser.parse(pattern))}
    return None if frozenset() in ways else sorted(ways, key=sorted)


def trigram_postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: (trigram, doc_id) for each of ``trigrams`` in the lower-case text."""
    folded = documents.select("doc_id", F.lower(full_text("text")).alias("folded"))
    found = F.array_compact(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams]))
    return folded.select(F.explode(found).alias("trigram"), "doc_id")


def candidates(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, kinds): the rules with a trigram query that a document may match."""
    wanted = [(rule.kind, way, trigram, len(query[way])) for rule in rules if (query := trigram_query(rule.pattern))
              for way in range(len(query)) for trigram in query[way]]
    if not wanted:
        return documents.select("doc_id", F.array().cast("array<string>").alias("kinds")).limit(0)
    # One array of terms for each trigram, written into the plan: the rules fix its size.
    terms = F.array(*[F.struct(*[F.lit(x).alias(n) for x, n in zip(row, ("kind", "way", "term", "needed"))]) for row in wanted])
    postings = trigram_postings(documents, sorted({row[2] for row in wanted}))
    met = postings.select("doc_id", "trigram", F.inline(terms)).filter("trigram = term")
    whole = met.groupBy("doc_id", "kind", "way", "needed").agg(F.count_distinct("trigram").alias("found")).filter("found = needed")
    return whole.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _chunks(values: Column) -> Column:
    """The array in parts of ``CHUNK``; what grows element by element is copied within a part only."""
    last = F.greatest(F.lit(0), F.floor((F.size(values) - 1) / CHUNK).cast("int"))
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(values, k * CHUNK + 1, F.lit(CHUNK)))


def _before(values: Column, merge) -> Column:
    """For each of some whole numbers, all those before it merged into 0."""

    def within(part: Column, start: Column) -> Column:
        return F.aggregate(part, F.array(start), lambda found, v: F.array_append(found, merge(F.element_at(found, -1), v)))

    def of_parts(parts: Column) -> Column:
        starts = within(F.transform(parts, lambda part: F.aggregate(part, F.lit(0), merge)), F.lit(0))
        return F.flatten(F.zip_with(parts, F.slice(starts, 1, F.size(parts)), lambda part, start: F.slice(within(part, start), 1, F.size(part))))

    return _let(values, lambda v: _let(_chunks(v), of_parts))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of the rule's matches in code points, from the lengths of the matches and of the text between them."""
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    sizes = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length)
    judged = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length)
    steps = F.arrays_zip(between.alias("gap"), sizes.alias("size"), judged.alias("judged"))

    def placed(steps: Column) -> Column:
        before = _before(F.transform(steps, lambda s: s["gap"] + F.coalesce(s["size"], F.lit(0))), lambda a, b: a + b)
        found = F.zip_with(steps, before, lambda s, at: F.struct(
            (at + s["gap"]).alias("start"), F.lit(order).alias("rank"), F.lit(rule.kind).alias("kind"),
            F.when(s["judged"] >= rule.least, at + s["gap"] + s["size"]).alias("end")))
        return F.filter(found, lambda span: span["end"].isNotNull())

    return F.when(F.regexp_like(text, F.lit(rule.pattern)), _let(steps, placed)).otherwise(F.array().cast(SPANS))


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, column: str = "secrets") -> DataFrame:
    """The documents with a further ``column``: an array of (start, rank, kind, end), by start and then by rule.

    Positions are in code points, with exclusive ends. Null text counts as empty and has none. A column that has the
    name already is replaced; all others stay.
    """
    may = candidates(documents, rules).select(F.col("doc_id").alias("_candidate_id"), F.col("kinds").alias("_kinds"))
    joined = documents.join(may, F.col("doc_id").eqNullSafe(F.col("_candidate_id")), "left")
    text = full_text("text")
    found = []
    for order, rule in enumerate(rules):
        spans = _spans(text, rule, order)
        if trigram_query(rule.pattern):
            spans = F.when(F.array_contains("_kinds", rule.kind), spans).otherwise(F.array().cast(SPANS))
        found.append(spans)
    return joined.withColumn(column, F.array_sort(F.concat(*found))).drop("_candidate_id", "_kinds")


def mask_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """The documents with each secret replaced by ``mask``; where secrets overlap, by one mask for all of them."""
    text = F.col("text")

    def masked_part(spans: Column) -> Column:
        """The text from where earlier secrets end to the end of these; only this part is searched for places."""
        first = spans[0]["at"]
        part = F.substring(text, first + 1, F.array_max(F.transform(spans, lambda s: s["end"])) - first)
        return _let(part, lambda part: F.array_join(F.transform(spans, lambda s: F.when(
            s["start"] >= s["at"], F.concat(F.substring(part, s["at"] - first + 1, s["start"] - s["at"]), F.lit(mask))).otherwise("")), ""))

    ends = F.transform("_secrets", lambda s: s["end"])
    placed = F.zip_with("_secrets", _before(ends, lambda a, b: F.greatest(a, b)), lambda s, at: F.struct(at.alias("at"), s["start"].alias("start"), s["end"].alias("end")))
    rest = F.substring(text, F.array_max(ends) + 1, F.length(text))
    masked = F.concat(F.array_join(_let(placed, lambda spans: F.transform(_chunks(spans), masked_part)), ""), rest)
    clean = F.when(F.size("_secrets") > 0, masked).otherwise(text)
    return find_secrets(documents, rules, "_secrets").withColumn("text", clean).drop("_secrets")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of the secrets of each kind in every document."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    listed = F.concat_ws(",", F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}") for rule in RULES]
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
