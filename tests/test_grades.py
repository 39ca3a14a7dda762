import pytest

from learnlytics.operators import grades as gr
from tests.conftest import data_root
from tests.helpers import assert_same

CASES = [
    (gr.completion_by_grade_job, gr.COMPLETION_BY_GRADE_SQL),
    (gr.letter_grades_job, gr.LETTER_GRADES_SQL),
    (gr.grade_averages_job, gr.GRADE_AVERAGES_SQL),
    (gr.score_distribution_job, gr.SCORE_DISTRIBUTION_SQL),
    (gr.top_results_job, gr.TOP_RESULTS_SQL),
    (gr.grade_statistics_job, gr.GRADE_STATISTICS_SQL),
    (gr.grade_gaussian_density_job, gr.GRADE_GAUSSIAN_DENSITY_SQL),
    (gr.quiz_time_correlation_job, gr.QUIZ_TIME_CORRELATION_SQL),
    (gr.question_statistics_job, gr.QUESTION_STATISTICS_SQL),
    (gr.attempt_limits_job, gr.ATTEMPT_LIMITS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), sql, root)


def test_letter_on_boundary(spark):
    from decimal import Decimal
    from pyspark.sql import Row
    g = spark.createDataFrame([Row(id=1, itemid=1, userid=1, finalgrade=Decimal("57.00000"), rawgrademax=Decimal("100.00000"),
                                   timemodified=1)], "id long, itemid long, userid long, finalgrade decimal(10,5), "
                                                      "rawgrademax decimal(10,5), timemodified long")
    out = gr.letter_grades(g, boundaries=[("A", 90), ("D", 57), ("F", 0)]).collect()
    assert out[0].letter == "D"


def test_pass_mark(spark):
    from decimal import Decimal
    from pyspark.sql import Row
    schema = "id long, itemid long, userid long, finalgrade decimal(10,5), rawgrademax decimal(10,5), timemodified long"
    g = spark.createDataFrame([Row(id=1, itemid=7, userid=1, finalgrade=Decimal(21), rawgrademax=Decimal(100), timemodified=1),
                               Row(id=2, itemid=7, userid=2, finalgrade=Decimal(50), rawgrademax=Decimal(100), timemodified=1)], schema)
    m = spark.createDataFrame([Row(id=7, gradepass=Decimal(50))], "id long, gradepass decimal(10,5)")
    got = {r.userid: r.state for r in gr.completion_by_grade(g, m).collect()}
    assert got == {1: "failed", 2: "passed"}


def test_question_statistics_broadcast_no_responses(spark, capsys):
    attempts = spark.range(4).selectExpr(
        "id", "1L AS quiz", "false AS preview", "'finished' AS state",
        "array(named_struct('questionid', 7L, 'mark', id / 4D, 'maxmark', 1D), named_struct('questionid', 8L, 'mark', 0.5D, 'maxmark', 1D)) AS responses")
    got = gr.question_statistics(attempts)
    got.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {r.questionid: (r.attempts, r.facility) for r in got.collect()} == {7: (4, 37.5), 8: (4, 50.0)}
