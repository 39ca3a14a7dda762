"""Scalar column expressions: dates, ratios, labels and formats.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage code generation.
Dates are derived from epoch seconds by integer arithmetic, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day_number(ts) -> Column:
    """Days since 1970-01-01 of an epoch-seconds column, in UTC."""
    return F.floor(col_(ts) / F.lit(SECONDS_PER_DAY)).cast("long")


def utc_date(ts) -> Column:
    """UTC calendar date of an epoch-seconds column."""
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))


def day_span(first, last) -> Column:
    """Calendar days from the first to the last time, inclusive (a span, not a count)."""
    return (utc_day_number(last) - utc_day_number(first) + F.lit(1)).cast("long")


def safe_ratio(num, *dens, digits: int = 1) -> Column:
    """``num / (den1 * den2 ...)`` rounded half up to ``digits`` decimals, exactly.

    NULL when any divisor is 0 or NULL. Works on integers: with ``d`` the product of the
    divisors and ``s = 10 ** digits``, the rounded value is ``(2*s*num + d) div (2*d) / s``.
    """
    scale = 10 ** digits
    d = None
    for den in dens:
        d = col_(den) if d is None else d * col_(den)
    d = F.nullif(d.cast("long"), F.lit(0))
    n = col_(num).cast("long")
    tenths = F.floor((F.lit(2 * scale) * n + d) / (F.lit(2) * d))
    return (tenths.cast("double") / F.lit(float(scale))).cast("double")


def yes_no(flag) -> Column:
    """'Yes' or 'No' for a boolean; NULL stays NULL."""
    return F.when(col_(flag).isNull(), F.lit(None)).when(col_(flag), "Yes").otherwise("No")


def percent_text(value, digits: int = 1) -> Column:
    """A number as a percentage with fixed decimals, for example ``33.3%``; NULL gives ''."""
    return F.coalesce(F.concat(F.format_number(col_(value), digits), F.lit("%")), F.lit(""))


def date_text(ts, fmt: str = "yyyy-MM-dd") -> Column:
    """An epoch-seconds column as a UTC date text; 0 or NULL gives ''."""
    t = col_(ts)
    return F.when(t.isNull() | (t == 0), F.lit("")).otherwise(F.date_format(utc_date(t), fmt))


def recency_label(seconds) -> Column:
    """'now' under a minute, whole minutes under two hours, otherwise whole hours."""
    s = col_(seconds)
    return (F.when(s < 60, F.lit("now"))
            .when(s < 7200, F.concat(F.floor(s / 60).cast("string"), F.lit(" mins")))
            .otherwise(F.concat(F.floor(s / 3600).cast("string"), F.lit(" hours"))))


def full_name(first, last) -> Column:
    """First and last name, each trimmed, joined by one space, trimmed again."""
    return F.trim(F.concat_ws(" ", F.trim(col_(first)), F.trim(col_(last))))


def blank(c) -> Column:
    """True when a text is NULL or empty after trimming blanks."""
    return F.coalesce(F.trim(col_(c)) == F.lit(""), F.lit(True))


def code_label(c, mapping: dict) -> Column:
    """Map codes to labels; an unknown code gives NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col_(c))
