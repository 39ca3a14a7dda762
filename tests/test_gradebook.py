"""Course totals, grade changes, regraded quizzes and study sessions on small rows whose results are worked out by hand."""

from decimal import Decimal

import pytest

from learnlytics.operators.gradebook import (COURSE_TOTALS_SQL, GRADE_CHANGES_SQL, course_totals, course_totals_job, grade_changes,
                                             grade_changes_job, regraded_quizzes, write_regraded)
from learnlytics.operators.sessions import STUDY_SESSIONS_SQL, study_sessions, study_sessions_job, study_time
from learnlytics.sources.tables import SCHEMAS
from tests.conftest import data_root
from tests.helpers import assert_same

GRADE = "id long, itemid long, userid long, finalgrade decimal(10,5), rawgrademax decimal(10,5), timemodified long, overridden boolean"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def grades(spark, *rows):
    return spark.createDataFrame([(i, item, user, None if g is None else Decimal(g), Decimal(100), t, o) for i, item, user, g, t, o in rows], GRADE)


def test_totals_rank_equal_shares_alike(spark):
    enrolment = spark.createDataFrame([(3, u, 1 if u == 6 else 0) for u in range(1, 7)] + [(3, 1, 1)], "courseid long, userid long, status int")
    roles = spark.createDataFrame([(5, 30, u) for u in range(1, 8)] + [(5, 30, 1), (3, 30, 2)], "roleid long, contextid long, userid long")
    context = spark.createDataFrame([(30, 50, 3)], "id long, contextlevel int, instanceid long")
    modules = spark.createDataFrame([(11, 3, Decimal(30)), (12, 3, Decimal(90)), (13, 3, None), (14, 4, Decimal(10))], "id long, course long, grademax decimal(10,5)")
    # A third of either activity is the same share. User 3's newest grade is empty, and user 4 misses a third by the least mark.
    grade = grades(spark, (1, 11, 1, "10", 5, False), (2, 12, 2, "30", 5, False), (3, 11, 3, "30", 5, False), (4, 11, 3, None, 5, False),
                   (5, 12, 4, "29.99999", 5, False), (6, 11, 5, "20", 1, False), (7, 12, 5, "90", 1, False), (8, 13, 1, "9", 1, False),
                   (9, 14, 1, "9", 1, False), (10, 11, 6, "30", 1, False))
    found = {r.userid: r for r in course_totals(enrolment, roles, context, modules, grade).collect()}
    assert {u: (r.graded, r["rank"]) for u, r in found.items()} == {1: (1, 2), 2: (1, 2), 3: (0, None), 4: (1, 4), 5: (2, 1)}
    assert (found[5].total, found[5].maximum) == (Decimal(110), Decimal(120)) and found[5].percent == pytest.approx(1100 / 12)
    assert found[3].total is None and found[3].percent is None
    everyone = {r.userid: r["rank"] for r in course_totals(enrolment, roles, context, modules, grade, only_active=False).collect()}
    assert everyone == {1: 3, 2: 3, 3: None, 4: 5, 5: 2, 6: 1}


def test_changes_name_the_grade_before(spark):
    account = spark.createDataFrame([(7, " Ana ", ""), (8, "Bo", "Li")], "id long, firstname string, lastname string")
    grade = grades(spark, (1, 5, 7, None, 1, False), (2, 5, 7, "0", 2, False), (3, 5, 7, "0", 3, False), (5, 5, 7, "4", 3, False), (4, 5, 8, "1", 9, False), (6, 5, 9, "1", 3, False))
    assert rows_of(grade_changes(grade, account, start=3, end=9)) == [
        (5, 5, 7, "Ana", Decimal(0), Decimal(4), 3), (6, 5, 9, None, None, Decimal(1), 3)]
    assert grade_changes(grade, account, revised_only=False).count() == 6
    assert [r[0] for r in rows_of(grade_changes(grade, account))] == [2, 4, 5, 6]


ATTEMPTS = "id long, quiz long, userid long, attempt int, preview boolean, state string, responses array<struct<mark double, maxmark double>>"


def test_quizzes_are_regraded_by_each_method(spark, tmp_path):
    def attempt(i, user, n, *marks, state="finished", preview=False, quiz=5):
        return i, quiz, user, n, preview, state, list(marks)

    attempts = spark.createDataFrame([
        attempt(1, 7, 1, (1.0, 3.0), (None, 3.0)), attempt(2, 7, 2, (2.0, 3.0)), attempt(3, 7, 3, (1.0, 2.0)), attempt(4, 7, 4, (3.0, 3.0), state="abandoned"),
        attempt(5, 8, 1, (1.0, 1.0), preview=True), attempt(6, 8, 1, (0.0, 0.0)), attempt(7, 9, 1, (1.0, 1.0)), attempt(8, 10, 1, (1.0, 1.0)),
        attempt(9, 11, 1, (1.0, 1.0)), attempt(10, 7, 1, (1.0, 1.0), quiz=6)], ATTEMPTS)
    modules = spark.createDataFrame([(5, Decimal(10)), (6, None)], "id long, grademax decimal(10,5)")
    grade = grades(spark, (20, 5, 7, "6.66667", 5, False), (21, 5, 9, "3", 5, True), (22, 5, 11, None, 5, False))
    found = regraded_quizzes(attempts, modules, grade)
    assert rows_of(found) == [(5, 10, None, Decimal(10), "added"), (5, 11, None, Decimal(10), "changed"), (5, 7, Decimal("6.66667"), Decimal("6.66667"), "unchanged"),
                              (5, 9, Decimal(3), Decimal(10), "kept")]
    for method, expected in {"average": "4.44444", "first": "1.66667", "last": "5"}.items():
        assert regraded_quizzes(attempts, modules, grade, method).filter("userid = 7").first().new_grade == Decimal(expected)
    write_regraded(grade, found, modules, str(tmp_path / "grade"), 99)
    history = spark.read.parquet(str(tmp_path / "grade"))
    assert rows_of(history.filter("id > 22").select("id", "userid", "finalgrade", "rawgrademax", "timemodified")) == [
        (23, 10, Decimal(10), Decimal(10), 99), (24, 11, Decimal(10), Decimal(10), 99)]
    assert history.count() == 5


def test_sessions_end_with_a_pause(spark):
    def event(i, t, user=7, course=3, activity=11, level=70, acting=None):
        row = dict.fromkeys(SCHEMAS["logstore"].names) | dict(id=i, timecreated=t, userid=user, courseid=course, contextinstanceid=activity, contextlevel=level, realuserid=acting)
        return tuple(row.values())

    log = spark.createDataFrame([event(1, 100), event(1, 100), event(2, 110, activity=12), event(3, 120, activity=13, level=50), event(4, 130), event(5, 141),
                                 event(6, 125, course=4), event(7, 135, acting=2), event(8, 135, user=0), event(9, 135, course=1), event(10, 141, acting=0)], SCHEMAS["logstore"])
    found = study_sessions(log, gap=10)
    assert rows_of(found) == [(7, 3, 100, 130, 30, 4, 2), (7, 3, 141, 141, 0, 2, 1), (7, 4, 125, 125, 0, 1, 1)]
    assert rows_of(study_time(found)) == [(7, 3, 2, 30, 6), (7, 4, 1, 0, 1)]
    assert study_sessions(log.limit(0)).count() == 0


@pytest.mark.parametrize("job, sql", [(course_totals_job, COURSE_TOTALS_SQL), (grade_changes_job, GRADE_CHANGES_SQL), (study_sessions_job, STUDY_SESSIONS_SQL)])
def test_same_as_sql(spark, job, sql):
    root = data_root("sf0.01")
    assert_same(job(spark, root), sql, root)
