"""Rosters, forum subscribers, course completion and question usage on small rows whose results are worked out by hand."""

import pytest

from learnlytics.operators.completion import course_completion
from learnlytics.operators.maintenance import backlog_health
from learnlytics.operators.reports import question_usage
from learnlytics.operators.rosters import forum_subscribers, readable_roster


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_roster_labels_and_names(spark):
    enrolments = spark.createDataFrame([(1, 3, 7, 0), (2, 3, 8, 2), (3, 3, 9, 5), (4, 3, 10, None), (5, 3, 7, 1)], "id long, courseid long, userid long, status int")
    account = spark.createDataFrame([(7, " Ana ", "de  Lima "), (8, "", " Bo"), (9, " ", "")], "id long, firstname string, lastname string")
    assert rows_of(readable_roster(enrolments, account)) == [
        (1, 3, 7, "Ana de  Lima", "Active"), (2, 3, 8, "Bo", "Not current"), (3, 3, 9, "", None), (4, 3, 10, None, None), (5, 3, 7, "Ana de  Lima", "Suspended")]


RULE = ("moduleid long, ruleid long, kind string, negate boolean, itemid long, min_percent double, max_percent double, time long, "
        "groupid long, field string, op string, value string")


def test_subscribers_whom_the_rules_let_in(spark):
    modules = spark.createDataFrame([(11, 3, "forum"), (12, 3, "forum"), (13, 1, "forum"), (14, 3, "quiz")], "id long, course long, modname string")
    account = spark.createDataFrame([(u, f"u{u}@x", u == 5) for u in range(1, 8)], "id long, email string, deleted boolean")
    # User 2 is enrolled twice, user 3 suspended, user 5 deleted, user 6 not enrolled.
    enrolments = spark.createDataFrame([(3, 1, 0), (3, 2, 0), (3, 2, 1), (3, 3, 1), (3, 5, 0), (3, 7, None)], "courseid long, userid long, status int")
    subscriptions = spark.createDataFrame([(f, u) for f in (11, 12, 13, 14) for u in range(1, 8)] + [(11, 1)], "forum long, userid long")
    rules = spark.createDataFrame([(12, 1, "group", False, None, None, None, None, 1, None, None, None),
                                   (12, 2, "profile", True, None, None, None, None, None, "country", "equals", ""),
                                   (13, 3, "date_until", False, None, None, None, 100, None, None, None, None)], RULE)
    profiles = spark.createDataFrame([(1, "country", ""), (2, "country", "DE")], "userid long, field string, profile_value string")
    groups = spark.createDataFrame([(1, 1), (2, 1)], "userid long, groupid long")
    grades = spark.createDataFrame([], "userid long, itemid long, percent double")

    def found(as_of):
        return rows_of(forum_subscribers(subscriptions, modules, enrolments, account, rules, profiles, groups, grades, as_of))

    assert found(100) == [(11, 1, "u1@x"), (11, 2, "u2@x"), (12, 2, "u2@x")]
    assert [row for row in found(99) if row[0] == 13] == [(13, u, f"u{u}@x") for u in (1, 2, 3, 4, 6, 7)]


@pytest.mark.parametrize("aggregation, complete", [("all", [False, True, False]), ("any", [True, True, False])])
def test_course_completion(spark, aggregation, complete):
    criteria = spark.createDataFrame([(3, "date", None, None, None, 100), (3, "activity", 21, "quiz", 50.0, None), (3, "activity", 22, "assign", None, None),
                                      (3, "activity", 23, "page", 0.0, None), (4, "date", None, None, None, 101)],
                                     "course_id long, kind string, module_id long, modname string, gradepass double, time long")
    students = spark.createDataFrame([(3, 7), (3, 8), (3, 8), (4, 7), (5, 7)], "course_id long, userid long")
    log = spark.createDataFrame([(70, 22, 7, "viewed"), (70, 22, 8, "submitted"), (70, 23, 8, "viewed"), (70, 23, 8, "viewed"), (50, 23, 7, "viewed"),
                                 (70, 21, 7, "submitted"), (70, 23, 9, "viewed")], "contextlevel int, contextinstanceid long, userid long, action string")
    # User 7 passed first and failed later; of user 8's two newest marks the one with the higher id counts.
    grade = spark.createDataFrame([(1, 21, 7, 60.0, 100.0, 5), (2, 21, 7, 49.0, 100.0, 6), (3, 21, 8, 10.0, 100.0, 9), (4, 21, 8, 50.0, 100.0, 9)],
                                  "id long, itemid long, userid long, finalgrade double, rawgrademax double, timemodified long")
    found = rows_of(course_completion(criteria, students, log, grade, 100, aggregation))
    assert found == [(3, 7, 4, 1, complete[0]), (3, 8, 4, 4, complete[1]), (4, 7, 1, 0, complete[2])]


def test_question_usage_counts_apart(spark):
    question = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    comments = spark.createDataFrame([("qbank_comment", "question", 1, 10, 5)] * 3 + [("qbank_comment", "question", 2, 11, 5), ("other", "question", 2, 10, 5),
                                     ("qbank_comment", "page", 2, 10, 5)], "component string, commentarea string, itemid long, contextid long, timecreated long")
    context = spark.createDataFrame([(10, 10), (11, 50)], "id long, contextlevel int")
    attempts = spark.createDataFrame([(100, [(1,), (1,), (3,)]), (200, [(1,)]), (300, []), (400, None)], "timestart long, responses array<struct<questionid:long>>")
    assert rows_of(question_usage(question, comments, context, attempts)) == [(1, 3, 200), (2, 0, None), (3, 0, 100)]


def test_levels_of_a_queue(spark):
    def level(*times):
        return tuple(backlog_health(spark.createDataFrame([(t,) for t in times], "nextruntime long"), 20_000).first())

    assert level() == (0, None, "OK") and level(20_500, 21_000) == (2, -500, "INFO") and level(19_400) == (1, 600, "INFO")
    assert level(19_399, 30_000) == (2, 601, "WARNING") and level(5600) == (1, 14_400, "WARNING") and level(5599) == (1, 14_401, "ERROR")
