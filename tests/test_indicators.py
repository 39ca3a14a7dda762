import pytest

from learnlytics.operators import indicators as ind
from learnlytics.operators import timesplit as ts
from tests.conftest import data_root
from tests.helpers import assert_same

CASES = [
    (ts.course_time_ranges_job, ts.COURSE_TIME_RANGES_SQL),
    (ts.periodic_time_ranges_job, ts.PERIODIC_TIME_RANGES_SQL),
    (ind.indicator_course_setup_job, ind.INDICATOR_COURSE_SETUP_SQL),
    (ind.indicator_user_profile_job, ind.INDICATOR_USER_PROFILE_SQL),
    (ind.indicator_access_after_end_job, ind.INDICATOR_ACCESS_AFTER_END_SQL),
    (ind.target_no_access_job, ind.TARGET_NO_ACCESS_SQL),
    (ind.target_no_teaching_job, ind.TARGET_NO_TEACHING_SQL),
    (ind.indicator_cognitive_depth_job, ind.INDICATOR_COGNITIVE_DEPTH_SQL),
    (ind.indicator_social_breadth_job, ind.INDICATOR_SOCIAL_BREADTH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), sql, root)


def test_split_methods(spark):
    from pyspark.sql import Row
    c = spark.createDataFrame([Row(id=5, startdate=1000, enddate=1103)])
    acc = ts.split_ranges(c, "quarters_accum").orderBy("range_index").collect()
    assert [(r.range_start, r.range_end) for r in acc] == [(1000, 1025), (1000, 1051), (1000, 1077), (1000, 1103)]
    eq = ts.split_ranges(c, "quarters").orderBy("range_index").collect()
    assert [(r.range_start, r.range_end) for r in eq] == [(1000, 1025), (1025, 1051), (1051, 1077), (1077, 1103)]
    one = ts.split_ranges(c, "single").collect()[0]
    assert (one.range_start, one.range_end, one.predict_at) == (1000, 1103, 0)


def test_month_steps_clamp(spark):
    from pyspark.sql import Row
    jan31 = 1706659200
    c = spark.createDataFrame([Row(id=5, startdate=jan31, enddate=0)])
    r = ts.periodic_ranges(c, "upcoming", "1 month", as_of=jan31 + 70 * 86400).orderBy("range_index").collect()
    assert r[1].range_start == 1709164800


def test_feature_matrix_shape(spark):
    fm = ind.feature_matrix_job(spark, data_root("odd"))
    rows = fm.collect()
    assert rows and all(len(r.features) == len(ind.FEATURE_NAMES) for r in rows)
    assert all(-1.0 <= v <= 1.0 for r in rows for v in r.features)
    assert len({(r.sample_id, r.range_index) for r in rows}) == len(rows)


def test_events_are_reduced_before_a_shuffle_and_copies_are_one_submission(spark, capsys):
    # User 1 submitted once, logged twice; user 2 submitted twice.
    log = spark.sql("""SELECT *, 70 AS contextlevel, 9L AS contextinstanceid, 'c' AS crud, 'submission' AS target, 'submitted' AS action,
        'mod_assign' AS component FROM VALUES (1L, 1L, 15L), (1L, 1L, 15L), (2L, 2L, 15L), (3L, 2L, 15L) AS log(id, userid, timecreated)""")
    modules = spark.sql("SELECT 9L AS id, 5L AS course, 'assign' AS modname")
    ranges = spark.sql("SELECT 5L AS course_id, 0 AS range_index, 10L AS range_start, 20L AS range_end")
    got = ind.module_levels(log, modules, ranges)
    got.explain()
    assert "hashpartitioning(id#" not in capsys.readouterr().out
    assert {r.userid: (r.cognitive, r.social) for r in got.collect()} == {1: (2, 2), 2: (5, 2)}


def test_tasks_that_reduce_events_grow_in_number_with_the_log(spark, monkeypatch, capsys):
    monkeypatch.setattr(ind, "LEVEL_ROWS", 2)
    log = spark.sql("""SELECT id, 70 AS contextlevel, id % 3 AS contextinstanceid, id AS userid, 15L AS timecreated, 'r' AS crud, 'post' AS target,
        'viewed' AS action, 'mod_forum' AS component FROM range(20)""")
    modules = spark.sql("SELECT id, 5L AS course, 'forum' AS modname FROM range(3)")
    ranges = spark.sql("SELECT 5L AS course_id, 0 AS range_index, 10L AS range_start, 20L AS range_end")
    got = ind.module_levels(log, modules, ranges)
    got.explain()
    assert ", 11), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert {(r.userid, r.module_id) for r in got.collect()} == {(i, i % 3) for i in range(20)}
