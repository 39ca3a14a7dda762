import os
import tempfile

import pytest

from learnlytics.operators import performance as pf
from learnlytics.sources.tables import Tables
from tests.conftest import data_root
from tests.helpers import assert_same

CASES = [
    (pf.raw_log_mart_job, pf.RAW_LOG_MART_SQL),
    (pf.student_profile_mart_job, pf.STUDENT_PROFILE_MART_SQL),
    (pf.student_quiz_detail_job, pf.STUDENT_QUIZ_DETAIL_SQL),
    (pf.student_assignment_detail_job, pf.STUDENT_ASSIGNMENT_DETAIL_SQL),
    (pf.student_resource_access_job, pf.STUDENT_RESOURCE_ACCESS_SQL),
    (pf.course_summary_mart_job, pf.COURSE_SUMMARY_MART_SQL),
    (pf.course_activity_summary_job, pf.COURSE_ACTIVITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), sql, root)


def test_etl_marts_equal_their_jobs(spark):
    root = data_root("odd")
    wh = tempfile.mkdtemp(prefix="cp-")
    t = Tables(spark, root)
    pf.course_performance_etl(spark, t, wh)
    wm = pf.course_performance_etl(spark, t, wh, export_format="csv").collect()[0]
    assert wm.process_name == "course_performance"
    version = os.path.join(wh, "cp_versions", "v000002")
    assert_same(spark.read.parquet(os.path.join(version, "cp_course_summary")), pf.COURSE_SUMMARY_MART_SQL, root)
    assert_same(spark.read.parquet(os.path.join(version, "cp_student_resource_access")),
                pf.STUDENT_RESOURCE_ACCESS_SQL, root)
    assert os.path.isdir(os.path.join(version, "export", "cp_course_summary"))


def test_clean_then_run_equals_a_first_run(spark):
    """After a clean, days that the log no longer holds are gone from the marts."""
    root = data_root("odd")
    wh = tempfile.mkdtemp(prefix="cp-clean-")
    t = Tables(spark, root)
    later = t.logstore.filter("timecreated >= 1710000000")
    first = pf.course_performance_etl(spark, t, wh).collect()[0]
    cleaned = pf.clean_course_performance(spark, wh).collect()[0]
    assert cleaned.last_date is None and cleaned.last_timecreated is None
    shorter = Tables(spark, root)
    shorter.logstore = later
    again = pf.course_performance_etl(spark, shorter, wh).collect()[0]
    assert again.last_date == first.last_date
    mart = spark.read.parquet(os.path.join(wh, "cp_versions", "v000003", "cp_student_resource_access"))
    assert sorted(mart.collect()) == sorted(pf.student_resource_access(later).collect())


def test_raw_log_drops_copies_in_its_only_shuffle(spark, capsys):
    log = spark.range(6).selectExpr("id % 4 AS id", "86400 * (id % 2) AS timecreated", "'viewed' AS action")
    got = pf.raw_log(log)
    got.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "rangepartitioning" in plan
    assert sorted((r.id, r.event_date.isoformat()) for r in got.collect()) == [
        (0, "1970-01-01"), (1, "1970-01-02"), (2, "1970-01-01"), (3, "1970-01-02")]


def test_only_rows_with_a_repeated_id_are_shuffled_whole(spark, monkeypatch):
    # Ids 0 to 9 come twice, and id 5 also on another day.
    log = spark.range(2000).selectExpr("id % 1990 AS id", "86400 * (id % 1990 % 3) AS timecreated", "'viewed' AS action")
    log = log.union(spark.sql("SELECT 5L, 864000L, 'viewed'"))
    shuffled = []
    monkeypatch.setattr(pf, "raw_log", lambda rows, whole=pf.raw_log: shuffled.append(rows.count()) or whole(rows))
    path = os.path.join(tempfile.mkdtemp(prefix="cp-raw-"), "log")
    pf.write_raw_log(log, path)
    got = spark.read.parquet(path)
    assert 21 <= shuffled[0] < 100
    assert got.count() == got.select("id", "event_date").distinct().count() == 1991


def test_repeated_ids_are_found_without_a_row_for_each_id(spark, capsys):
    ids = [*range(-200, 5000), 7, 8, 8, 9, 9, 9, -3, -200, None, None, 2**62, 2**62]
    log = spark.createDataFrame([(i,) for i in ids], "id long")
    found = {r.id for r in pf.repeated_ids(log).collect()}
    assert found >= {7, 8, 9, -3, -200, None, 2**62}
    assert found <= {None, -3, -200, 2**62, *range(64)}  # only the block with an id of three or more copies is given whole
    assert not {r.id for r in pf.repeated_ids(spark.range(5000)).collect()}
    pf.repeated_ids(log).explain()
    assert "hashpartitioning(id" not in capsys.readouterr().out


def test_raw_log_mart_keeps_one_row_of_copies_with_and_without_an_id(spark):
    log = spark.createDataFrame([(i, 10, "viewed") for i in (1, 2, 2, 3, 3, 3, 4, None, None)], "id long, timecreated long, action string")
    path = os.path.join(tempfile.mkdtemp(prefix="cp-raw-"), "log")
    pf.write_raw_log(log, path)
    assert sorted((r.id or 0) for r in spark.read.parquet(path).collect()) == [0, 1, 2, 3, 4]
