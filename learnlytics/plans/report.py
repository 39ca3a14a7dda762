"""Report definitions applied as DataFrame calls: a main table with joined entities, chosen
columns with optional aggregations, fixed conditions, user filters and a sort order.

A definition is plain data. :func:`run_report` joins only the entities whose alias a column,
condition or filter uses, applies conditions and filters before grouping, groups by every
column without an aggregation, checks each aggregation against its column's type, and formats
values after aggregation. Catalyst then prunes columns and pushes the filters into the scans.

Aggregations are :class:`Aggregation` values: the types they accept, a column expression and a
formatter. Users declare their own and register them by name with :func:`register_aggregation`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.functions.columns import utc_date, yes_no

INTEGER, FLOAT, BOOLEAN, TIMESTAMP, TEXT, DATE = "integer", "float", "boolean", "timestamp", "text", "date"
ALL_TYPES = (INTEGER, FLOAT, BOOLEAN, TIMESTAMP, TEXT, DATE)


def type_kind(dt: T.DataType) -> str:
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return INTEGER
    if isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
        return FLOAT
    if isinstance(dt, T.BooleanType):
        return BOOLEAN
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return TIMESTAMP
    if isinstance(dt, T.DateType):
        return DATE
    return TEXT


def one_decimal(c: Column) -> Column:
    return F.format_string("%.1f", c)


@dataclass(frozen=True)
class Aggregation:
    """An aggregation: accepted column kinds, an expression over the column and a formatter."""
    name: str
    accepts: tuple[str, ...]
    expr: Callable[[Column], Column]
    formatter: Callable[[Column], Column] | None = None
    numeric_input: bool = False

    def apply(self, c: Column, kind: str) -> Column:
        if kind not in self.accepts:
            raise TypeError(f"aggregation {self.name!r} does not accept {kind} columns")
        if self.numeric_input and kind == BOOLEAN:
            c = c.cast("int")
        return self.expr(c)


def _percent_tenths(c: Column) -> Column:
    """100 times the mean of a 0/1 column, rounded half up to tenths, as text with '%'."""
    s, n = F.sum(c.cast("long")), F.count(c)
    tenths = F.floor((F.lit(2000) * s + n) / (F.lit(2) * n)).cast("long")
    return F.concat(F.floor(tenths / 10).cast("string"), F.lit("."), (tenths % 10).cast("string"), F.lit("%"))


def _concat(values: Column) -> Column:
    return F.array_join(F.array_sort(values), ", ")


AGGREGATIONS: dict[str, Aggregation] = {
    "count": Aggregation("count", ALL_TYPES, F.count),
    "countdistinct": Aggregation("countdistinct", ALL_TYPES, F.count_distinct),
    "sum": Aggregation("sum", (INTEGER, FLOAT, BOOLEAN), F.sum, numeric_input=True),
    "avg": Aggregation("avg", (INTEGER, FLOAT, BOOLEAN), lambda c: F.avg(c.cast("double")), one_decimal,
                       numeric_input=True),
    "min": Aggregation("min", (INTEGER, FLOAT, TIMESTAMP, BOOLEAN, DATE), F.min),
    "max": Aggregation("max", (INTEGER, FLOAT, TIMESTAMP, BOOLEAN, DATE), F.max),
    "percent": Aggregation("percent", (BOOLEAN,), _percent_tenths),
    "groupconcat": Aggregation("groupconcat", ALL_TYPES, lambda c: _concat(F.collect_list(c.cast("string")))),
    "groupconcatdistinct": Aggregation("groupconcatdistinct", ALL_TYPES,
                                       lambda c: _concat(F.collect_set(c.cast("string")))),
}


def register_aggregation(agg: Aggregation) -> None:
    """Make a user-declared aggregation available to report columns by its name."""
    AGGREGATIONS[agg.name] = agg


FORMATS: dict[str, Callable[[Column], Column]] = {
    "yesno": yes_no,
    "date": lambda c: F.when(c.isNull() | (c == 0), F.lit("")).otherwise(
        utc_date(c).cast("string")),
    "percent": lambda c: F.coalesce(F.concat(one_decimal(c), F.lit("%")), F.lit("")),
    "text": lambda c: c.cast("string"),
}


@dataclass(frozen=True)
class Entity:
    """A table joined to the report under ``alias`` by a join condition in SQL."""
    table: str
    alias: str
    on: str
    how: str = "left"


@dataclass(frozen=True)
class ReportColumn:
    """An output column: an SQL expression over aliases, an optional aggregation and format."""
    name: str
    expr: str
    aggregation: str | None = None
    format: str | None = None


@dataclass(frozen=True)
class Filter:
    """A user filter: column expression, operator and value. An empty ``in`` list keeps all rows."""
    expr: str
    op: str
    value: object = None


@dataclass
class ReportDefinition:
    main: str
    alias: str
    columns: list[ReportColumn]
    entities: list[Entity] = field(default_factory=list)
    conditions: list[str] = field(default_factory=list)
    filters: list[Filter] = field(default_factory=list)
    sort: list[tuple[str, bool]] = field(default_factory=list)


def _filter_column(f: Filter) -> Column | None:
    c = F.expr(f.expr)
    op = f.op
    if op == "in":
        values = list(f.value or [])
        return c.isin(values) if values else None
    if op in ("=", "!=", ">", ">=", "<", "<="):
        return {"=": c == f.value, "!=": c != f.value, ">": c > f.value, ">=": c >= f.value,
                "<": c < f.value, "<=": c <= f.value}[op]
    text = F.lower(F.coalesce(c.cast("string"), F.lit("")))
    v = str(f.value or "").lower()
    if op == "contains":
        return text.contains(v)
    if op == "not_contains":
        return ~text.contains(v)
    if op == "starts_with":
        return text.startswith(v)
    if op == "ends_with":
        return text.endswith(v)
    if op == "empty":
        return F.trim(text) == ""
    if op == "not_empty":
        return F.trim(text) != ""
    if op == "checked":
        return c == F.lit(True)
    if op == "not_checked":
        return c == F.lit(False)
    raise ValueError(f"unknown filter operator {op!r}")


def _aliases_used(d: ReportDefinition) -> set[str]:
    """Aliases of the entities the report needs, including those their join conditions need."""
    text = " ".join([c.expr for c in d.columns] + d.conditions + [f.expr for f in d.filters])
    used = {e.alias for e in d.entities if f"{e.alias}." in text}
    while True:
        more = {e.alias for e in d.entities for u in d.entities
                if u.alias in used and e.alias != u.alias and f"{e.alias}." in u.on} - used
        if not more:
            return used
        used |= more


def run_report(tables: dict[str, DataFrame], d: ReportDefinition) -> DataFrame:
    """Apply a report definition to the named tables and return its rows in the definition's order."""
    df = tables[d.main].alias(d.alias)
    used = _aliases_used(d)
    for e in d.entities:
        if e.alias in used:
            df = df.join(tables[e.table].alias(e.alias), F.expr(e.on), e.how)
    for cond in d.conditions:
        df = df.filter(F.expr(cond))
    for f in d.filters:
        c = _filter_column(f)
        if c is not None:
            df = df.filter(c)
    keys = [c for c in d.columns if c.aggregation is None]
    aggs = [c for c in d.columns if c.aggregation is not None]
    if aggs:
        staged = df.select(*[F.expr(c.expr).alias(c.name) for c in d.columns])
        kinds = {f.name: type_kind(f.dataType) for f in staged.schema.fields}
        exprs = []
        for c in aggs:
            agg = AGGREGATIONS[c.aggregation]
            value = agg.apply(F.col(c.name), kinds[c.name])
            if agg.formatter is not None and c.format is None:
                value = agg.formatter(value)
            exprs.append(value.alias(c.name))
        out = staged.groupBy(*[c.name for c in keys]).agg(*exprs) if keys else staged.agg(*exprs)
    else:
        out = df.select(*[F.expr(c.expr).alias(c.name) for c in d.columns])
    for c in d.columns:
        if c.format is not None:
            out = out.withColumn(c.name, FORMATS[c.format](F.col(c.name)))
    out = out.select(*[c.name for c in d.columns])
    if d.sort:
        out = out.orderBy(*[F.col(n).asc_nulls_first() if asc else F.col(n).desc_nulls_last() for n, asc in d.sort])
    return out
