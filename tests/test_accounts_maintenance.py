import pytest

from learnlytics.operators import accounts as acc
from learnlytics.operators import maintenance as mt
from tests.conftest import data_root
from tests.helpers import assert_same

CASES = [
    (acc.stale_accounts_job, acc.STALE_ACCOUNTS_SQL),
    (acc.select_audience_job, acc.SELECT_AUDIENCE_SQL),
    (acc.filter_participants_job, acc.FILTER_PARTICIPANTS_SQL),
    (acc.users_by_enrolment_job, acc.USERS_BY_ENROLMENT_SQL),
    (acc.users_without_role_job, acc.USERS_WITHOUT_ROLE_SQL),
    (acc.last_access_labels_job, acc.LAST_ACCESS_LABELS_SQL),
    (acc.paginate_participants_job, acc.PAGINATE_PARTICIPANTS_SQL),
    (mt.find_orphans_job, mt.FIND_ORPHANS_SQL),
    (mt.event_payload_fields_job, mt.EVENT_PAYLOAD_FIELDS_SQL),
    (mt.overdue_assignments_job, mt.OVERDUE_ASSIGNMENTS_SQL),
    (mt.scan_modified_since_job, mt.SCAN_MODIFIED_SINCE_SQL),
    (mt.check_keys_job, mt.CHECK_KEYS_SQL),
    (mt.apply_log_retention_job, mt.APPLY_LOG_RETENTION_SQL),
    (mt.idle_quiz_previews_job, mt.IDLE_QUIZ_PREVIEWS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), sql, root)


def test_filters(spark):
    from pyspark.sql import Row
    df = spark.createDataFrame([Row(id=1, s=True, t="Apple"), Row(id=2, s=False, t=None), Row(id=3, s=False, t="pear")])
    assert acc.filter_in(df, "id", []).count() == 3
    assert acc.filter_in(df, "id", [1, 3]).count() == 2
    assert [r.id for r in acc.filter_boolean(df, "s", "checked").collect()] == [1]
    assert acc.filter_boolean(df, "s", "not_checked").count() == 2
    assert [r.id for r in acc.filter_text(df, "t", "starts_with", "app").collect()] == [1]
    assert [r.id for r in acc.filter_text(df, "t", "empty").collect()] == [2]
    assert acc.filter_compare(df, "id", ">=", 2).count() == 2
    with pytest.raises(ValueError):
        acc.filter_compare(df, "id", "~", 2)


def test_erasure(spark):
    root = data_root("odd")
    out = {r.table_name: r for r in mt.cascade_delete_user_job(spark, root, user_ids=[3, 4]).collect()}
    assert set(out) == {n for n, _ in mt.USER_COLUMNS}
    assert all(r.rows_after <= r.rows_before for r in out.values())


def test_paginate_second_page(spark):
    root = data_root("sf0.01")
    p0 = acc.paginate_participants_job(spark, root, size=7).collect()
    p1 = acc.paginate_participants_job(spark, root, page=1, size=7).collect()
    assert [r.position for r in p0] == list(range(7)) or len(p0) < 7
    assert {r.userid for r in p0}.isdisjoint({r.userid for r in p1})
