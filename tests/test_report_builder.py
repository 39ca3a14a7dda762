import pytest

from learnlytics.plans.report import Entity, Filter, ReportColumn, ReportDefinition, run_report


def _tables(spark):
    users = spark.createDataFrame(
        [(1, "Ana", "Lima", True), (2, "Ana", "Souza", False), (3, "Ana", "Lima", False), (4, "Bo", None, True)],
        "id long, firstname string, lastname string, suspended boolean")
    posts = spark.createDataFrame([(10, 1), (11, 1), (12, 3)], "id long, userid long")
    return {"users": users, "posts": posts}


def test_grouping_aggregations_and_formats(spark):
    d = ReportDefinition(
        main="users", alias="u",
        columns=[ReportColumn("firstname", "u.firstname"),
                 ReportColumn("n", "u.id", "count"),
                 ReportColumn("names", "u.lastname", "groupconcatdistinct"),
                 ReportColumn("all_suspended", "u.suspended", "min", "yesno"),
                 ReportColumn("share", "u.suspended", "percent")],
        sort=[("firstname", True)])
    rows = [tuple(r) for r in run_report(_tables(spark), d).collect()]
    assert rows == [("Ana", 3, "Lima, Souza", "No", "33.3%"), ("Bo", 1, "", "Yes", "100.0%")]


def test_aggregation_rejects_wrong_type(spark):
    d = ReportDefinition(main="users", alias="u", columns=[ReportColumn("x", "u.lastname", "sum")])
    with pytest.raises(TypeError):
        run_report(_tables(spark), d)


def test_empty_in_filter_keeps_rows_and_unused_entity_is_not_joined(spark):
    d = ReportDefinition(
        main="users", alias="u",
        entities=[Entity("posts", "p", "p.userid = u.id")],
        filters=[Filter("u.id", "in", [])],
        columns=[ReportColumn("id", "u.id")])
    out = run_report(_tables(spark), d)
    assert out.count() == 4
    assert "Join" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_joined_entity_and_text_filter(spark):
    d = ReportDefinition(
        main="users", alias="u",
        entities=[Entity("posts", "p", "p.userid = u.id")],
        filters=[Filter("u.lastname", "starts_with", "LI")],
        columns=[ReportColumn("id", "u.id"), ReportColumn("posts", "p.id", "count")],
        sort=[("id", True)])
    assert [tuple(r) for r in run_report(_tables(spark), d).collect()] == [(1, 2), (3, 1)]
