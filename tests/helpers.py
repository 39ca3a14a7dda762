"""Comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["logstore", "course", "course_category", "context", "role_assignment", "account",
          "course_module", "grade", "quiz_attempt", "forum_post", "xapi_statement", "activity_summary",
          "user_enrolment", "course_upload", "question", "item_comment"]


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if abs(v) < 1e-9:
            return 0.0
        return v + 0.0
    if isinstance(v, decimal.Decimal):
        return float(v) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(canon(float(x)) for x in v.toArray())
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    return v


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(canon(r[c]) for c in cols) for r in df.collect()]


def rows_of_sql(con, sql, cols):
    rel = con.sql(sql)
    names = [n for n in rel.columns]
    data = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return [tuple(canon(row[i]) for i in idx) for row in data]


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.5g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, sql, root, ordered=False):
    con = duck(root)
    cols, got = rows_of_spark(df)
    want = rows_of_sql(con, sql, cols)
    if not ordered:
        got = sorted(got, key=lambda r: (repr(_coarse(r)), repr(r)))
        want = sorted(want, key=lambda r: (repr(_coarse(r)), repr(r)))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w), f"\n got  {dict(zip(cols, g))}\n want {dict(zip(cols, w))}"
