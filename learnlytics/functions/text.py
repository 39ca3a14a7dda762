"""Text column builders: HTML to text, tokens, n-grams and e-mail masking."""

from __future__ import annotations

from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.functions.columns import col_

WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"
SEPARATOR_PATTERN = r"[\p{Z}\p{C}]+"
EMAIL_MASK = "[email hidden]"
MAILTO_PATTERN = r"mailto:[^\s\"'<>]+"
EMAIL_PATTERN = r"(?<=^|[\s>])[^\s<>@]+@[^\s<>@]+\.[A-Za-z]{2,4}(?=$|[\s<])"


def strip_tags(html) -> Column:
    """HTML with script and style content dropped and every tag replaced by a space."""
    x = F.regexp_replace(col_(html), r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>", " ")
    x = F.regexp_replace(x, r"(?s)<!--.*?-->", " ")
    return F.regexp_replace(x, r"<[^>]*>", " ")


def decode_entities(text) -> Column:
    """All named and numeric character references decoded. Spark has no function for this, so batches go to Python."""
    @F.arrow_udf(T.StringType())
    def decoded(texts: pa.Array) -> pa.Array:
        return pa.array([t and unescape(t) for t in texts.to_pylist()], pa.string())

    return decoded(col_(text))


def collapse_space(text) -> Column:
    """Runs of Unicode white space become one space; the result is trimmed."""
    return F.trim(F.regexp_replace(col_(text), r"[\s\p{Z}\u0085]+", " "))


def html_to_text(html) -> Column:
    """Plain text from HTML: scripts, styles and tags removed, entities decoded, spaces collapsed."""
    return collapse_space(decode_entities(strip_tags(html)))


def word_tokens(text) -> Column:
    """Maximal runs of two or more Unicode word characters, in text order, case kept."""
    return F.regexp_extract_all(F.coalesce(col_(text), F.lit("")), F.lit(WORD_PATTERN), 0)


def separator_tokens(text) -> Column:
    """Pieces between runs of Unicode separator or control characters, empties dropped."""
    return F.filter(F.split(F.coalesce(col_(text), F.lit("")), SEPARATOR_PATTERN), lambda t: t != "")


def remove_words(tokens, words) -> Column:
    """Drop tokens equal (case-sensitive) to any of ``words``."""
    if not words:
        return col_(tokens)
    stop = F.array(*[F.lit(w) for w in words])
    return F.filter(col_(tokens), lambda t: ~F.array_contains(stop, t))


def word_ngrams(tokens, n: int) -> Column:
    """Space-joined n-grams of consecutive tokens, by offset."""
    t = col_(tokens)
    return F.when(F.size(t) >= n, F.transform(F.sequence(F.lit(1), F.size(t) - n + 1),
                                             lambda i: F.array_join(F.slice(t, i, n), " "))) \
        .otherwise(F.array().cast("array<string>"))


def char_ngrams(token, n: int) -> Column:
    """Runs of n consecutive code points inside one token, by offset."""
    s = col_(token)
    return F.when(F.length(s) >= n, F.transform(F.sequence(F.lit(1), F.length(s) - n + 1),
                                               lambda i: F.substring(s, i, n))) \
        .otherwise(F.array().cast("array<string>"))


def mask_emails(text) -> tuple[Column, Column]:
    """(masked text, number of matches): mailto links, then bare addresses bounded by space, a tag or an edge."""
    t = col_(text)
    n1 = F.regexp_count(t, F.lit(MAILTO_PATTERN))
    t1 = F.regexp_replace(t, MAILTO_PATTERN, EMAIL_MASK)
    n2 = F.regexp_count(t1, F.lit(EMAIL_PATTERN))
    t2 = F.regexp_replace(t1, EMAIL_PATTERN, EMAIL_MASK)
    return t2, (n1 + n2).cast("int")
