import pandas as pd

from learnlytics.operators.accounts import enrich_with_user
from learnlytics.operators.maintenance import backlog_health, overdue_items
from learnlytics.operators.reports import related_counts
from learnlytics.sources.datasets import map_rows, select_columns, to_numeric


def test_select_columns_keeps_dataset_order_and_to_numeric(spark):
    df = spark.createDataFrame([(1, "2.5", "x"), (2, "1d", " 7 ")], "a long, b string, c string")
    assert select_columns(df, keep=["c", "a"]).columns == ["a", "c"]
    assert select_columns(df, drop_positions=[0]).columns == ["b", "c"]
    got = [(r.b, r.c) for r in to_numeric(df, ["b", "c"], placeholder=-1.0).orderBy("a").collect()]
    assert got == [(2.5, -1.0), (-1.0, 7.0)]


def test_map_rows_with_columns_and_pandas(spark):
    df = spark.createDataFrame([(1,), (2,)], "x long")
    assert [r.y for r in map_rows(df, lambda d: d.selectExpr("x * 2 AS y")).collect()] == [2, 4]

    def add_one(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.assign(x=pdf["x"] + 1)
    assert sorted(r.x for r in map_rows(df, add_one, "x long").collect()) == [2, 3]


def test_user_lookup(spark):
    account = spark.createDataFrame([(7, "Ana", "Lima", "a@x")], "id long, firstname string, lastname string, email string")
    rows = enrich_with_user(spark.createDataFrame([(7,), (9,)], "userid long"), account).orderBy("userid").collect()
    assert rows[0].user_firstname == "Ana" and rows[1].user_firstname is None


def test_related_counts_backlog_and_overdue(spark):
    items = spark.createDataFrame([(1,), (2,)], "item long")
    rel = spark.createDataFrame([(1, 5), (1, 9)], "item_ref long, t long")
    got = sorted(tuple(r) for r in related_counts(items, rel, "item", "item_ref", "t").collect())
    assert got == [(1, 2, 9), (2, 0, None)]
    q = spark.createDataFrame([("a", 1000), ("a", 1500), ("b", 1950)], "kind string, timecreated long")
    levels = {r.kind: (r.tasks, r.oldest_age, r.level) for r in backlog_health(q, 2000, "timecreated", by=["kind"]).collect()}
    assert levels == {"a": (2, 1000, "WARNING"), "b": (1, 50, "INFO")}
    tasks = spark.createDataFrame([(1, 10, 100), (2, 0, 0), (3, 10, 95)], "id long, interval long, lastrun long")
    assert [r.id for r in overdue_items(tasks, 106).collect()] == [3]
