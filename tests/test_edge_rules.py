"""Rules at the edges of their inputs, with expected values worked out by hand."""

from pyspark.sql import functions as F

from learnlytics.functions import text as tx
from learnlytics.operators.assessment import evaluate_access, peer_assessment_grades
from learnlytics.operators.indicators import indicator_user_profile
from learnlytics.operators.maintenance import event_payload
from learnlytics.operators.models import labelled_sets
from learnlytics.operators.text import post_tokens
from learnlytics.plans.report import FORMATS
from learnlytics.sources.datasets import read_labeled_files
from learnlytics.sources.tables import Tables
from learnlytics.streaming.common import write_batch
from tests.conftest import data_root


def test_payload_takes_integer_members_only(spark):
    log = spark.createDataFrame([(1, '{"quizid": 12}'), (2, '{"quizid": "12"}'), (3, '{"quizid": 12.7}'), (4, None)], "id long, other string")
    assert {r.id: r.quizid for r in event_payload(log).collect()} == {1: 12, 2: None, 3: None, 4: None}


def test_blank_description_counts_for_the_profile(spark):
    account = spark.createDataFrame([(1, True, " ", 0, "", "", "", "", "", False), (2, True, "", 0, "", "", "", "", "", False)],
                                    "id long, confirmed boolean, description string, picture long, institution string, department string, address string, city string, country string, trackforums boolean")
    assert {r.userid: r.profile for r in indicator_user_profile(account).collect()} == {1: 0.0, 2: -1.0}


def test_review_with_more_errors_than_mapped_gets_the_last_grade(spark):
    reviews = spark.createDataFrame([(1, 1, r, d, 0) for r in (1, 2) for d in range(r)], "workshop long, submission long, reviewer long, dimension long, grade long")
    dimensions = spark.createDataFrame([(1, d, 2, 1) for d in range(2)], "workshop long, dimension long, weight long, maxgrade long")
    mappings = spark.createDataFrame([(1, 2, 60.0), (1, 3, 20.0)], "workshop long, nonegative long, grade double")
    row = peer_assessment_grades(reviews, dimensions, "numerrors", mappings).first()
    assert (row.reviewers, row.grade) == (2, 40.0)


def test_grade_above_full_marks_opens_an_activity_without_maximum(spark):
    rules = spark.createDataFrame([(5, 1, "grade", False, 9, 50.0, None, None, None, None, None, None)],
                                  "moduleid long, ruleid long, kind string, negate boolean, itemid long, min_percent double, max_percent double, time long, groupid long, field string, op string, value string")
    got = evaluate_access(spark.createDataFrame([(1, 5)], "userid long, moduleid long"), rules, spark.createDataFrame([(1, 9, 120.0)], "userid long, itemid long, percent double"),
                          spark.createDataFrame([], "userid long, field string, profile_value string"), spark.createDataFrame([], "userid long, groupid long"), 0)
    assert got.first().available


def test_entities_are_decoded_before_tokens_are_taken(spark):
    posts = spark.createDataFrame([(1, "<p>caf&eacute; &amp; th&#233; &lt;b&gt;</p>"), (2, None)], "id long, message string")
    assert posts.select(tx.html_to_text("message").alias("t")).first().t == "café & thé <b>"
    assert {r.post_id: r.tokens for r in post_tokens(posts).collect()} == {1: ["café", "thé"], 2: []}


def test_report_dates_are_utc_days_in_any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert spark.range(1).select(FORMATS["date"](F.lit(1704067200)).alias("d")).first().d == "2024-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_courses_are_left_to_predict_by_default(spark):
    train, other = labelled_sets(Tables(spark, data_root("sf0.001")))
    assert train.count() > 0 and other.count() > 0


def test_labelled_files_lie_one_level_deep(spark, tmp_path):
    for name in ("a/1.txt", "b/2.txt", "b/deeper/3.txt"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    assert sorted((r.label, r.text) for r in read_labeled_files(spark, str(tmp_path)).collect()) == [("a", "a/1.txt"), ("b", "b/2.txt")]


def test_an_empty_batch_leaves_the_store_readable(spark, tmp_path):
    path = str(tmp_path / "store")
    write_batch(spark.range(0), path, 0)
    write_batch(spark.range(3), path, 1)
    assert spark.read.parquet(path).count() == 3
