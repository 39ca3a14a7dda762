import pytest

from learnlytics.operators import completion as cp
from tests.conftest import data_root
from tests.helpers import assert_same

CASES = [
    (cp.completion_by_submission_job, cp.COMPLETION_BY_SUBMISSION_SQL),
    (cp.completion_by_count_job, cp.COMPLETION_BY_COUNT_SQL),
    (cp.course_progress_job, cp.COURSE_PROGRESS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), sql, root)


def test_lesson_time_pairs_start_and_end(spark):
    from pyspark.sql import Row

    def ev(i, name, t):
        return Row(id=i, component="mod_lesson", eventname=f"\\mod_lesson\\event\\{name}", contextinstanceid=9,
                   userid=1, timecreated=t)
    log = spark.createDataFrame([ev(1, "lesson_started", 0), ev(2, "lesson_ended", 300),
                                 ev(3, "lesson_started", 1000), ev(4, "lesson_ended", 1400), ev(4, "lesson_ended", 1400)])
    r = cp.lesson_time(log).collect()[0]
    assert r.reached_end and r.time_spent == 700
