from learnlytics.operators.assessment import (competency_rollup, competency_stats, evaluate_access,
                                              peer_assessment_grades, rubric_grade)
from learnlytics.operators.membership import desired_enrolments, retention_by_parent, sync_membership
from learnlytics.operators.prediction import prediction_feedback


def test_competency_rollup_needs_every_child(spark):
    comps = spark.createDataFrame([(1, 0), (11, 1), (12, 1), (2, 0), (21, 2), (3, 0)], "id long, parentid long")
    ratings = spark.createDataFrame(
        [(7, 11, True), (7, 12, True), (8, 11, True), (8, 12, False), (7, 21, True), (7, 3, True), (8, 12, True)],
        "userid long, competencyid long, proficient boolean")
    got = {(r.userid, r.competencyid): r.met for r in competency_rollup(comps, ratings).collect()}
    assert got[(7, 1)] is True
    assert got[(8, 1)] is True  # proficient in 12 by a later rating counts once
    assert got[(7, 2)] is True
    assert got[(7, 3)] is False  # no children: not met
    assert got[(7, 11)] is False


def test_competency_stats_least_proficient(spark):
    cc = spark.createDataFrame([(5, 1), (5, 2), (5, 3), (5, 4)], "courseid long, competencyid long")
    roster = spark.createDataFrame([(5, 7), (5, 8)], "courseid long, userid long")
    ratings = spark.createDataFrame([(5, 7, 1, True), (5, 8, 1, True), (5, 7, 2, True), (5, 7, 3, False),
                                     (5, 9, 4, True)],
                                    "courseid long, userid long, competencyid long, proficient boolean")
    rows = {r.userid: r for r in competency_stats(cc, ratings, roster).collect()}
    assert rows[7].competencies == 4 and rows[7].proficient == 2 and rows[8].proficient == 1
    assert list(rows[7].least_proficient) == [3, 4, 2]


def test_rubric_scaling_with_and_without_lock_zero(spark):
    levels = spark.createDataFrame([(1, 10, 100, 1), (1, 10, 101, 3), (1, 11, 110, 0), (1, 11, 111, 2)],
                                   "moduleid long, criterionid long, levelid long, score long")
    fill = spark.createDataFrame([(1, 7, 10, 101), (1, 7, 11, 110)], "moduleid long, userid long, criterionid long, levelid long")
    mg = spark.createDataFrame([(1, 50)], "moduleid long, grademax long")
    assert float(rubric_grade(levels, fill, mg).first().grade) == 25.0  # (3 - 1) / (5 - 1) * 50
    assert float(rubric_grade(levels, fill, mg, lock_zero=True).first().grade) == 30.0  # 3 / 5 * 50


def test_peer_grades_accumulative_and_error_mapping(spark):
    dims = spark.createDataFrame([(1, 1, 1.0, 10.0), (1, 2, 3.0, 10.0)], "workshop long, dimension long, weight double, maxgrade double")
    a = spark.createDataFrame([(1, 7, 8, 1, 10.0), (1, 7, 8, 2, 0.0), (1, 7, 9, 1, 5.0), (1, 7, 9, 2, 10.0)],
                              "workshop long, submission long, reviewer long, dimension long, grade double")
    acc = peer_assessment_grades(a, dims).first()
    assert acc.reviewers == 2 and abs(acc.grade - (25.0 + 87.5) / 2) < 1e-9
    maps = spark.createDataFrame([(1, 1.0, 80.0), (1, 3.0, 40.0)], "workshop long, nonegative double, grade double")
    err = peer_assessment_grades(a, dims, "numerrors", maps).first()
    assert abs(err.grade - (40.0 + 100.0) / 2) < 1e-9


def test_access_rules_with_negation_and_no_rules(spark):
    rm = spark.createDataFrame([(7, 1), (8, 1), (7, 2)], "userid long, moduleid long")
    rules = spark.createDataFrame(
        [(1, 10, "grade", False, 99, 50.0, None, None, None, None, None, None),
         (1, 11, "profile", True, None, None, None, None, None, "country", "is_empty", None)],
        "moduleid long, ruleid long, kind string, negate boolean, itemid long, min_percent double, "
        "max_percent double, time long, groupid long, field string, op string, value string")
    pct = spark.createDataFrame([(7, 99, 60.0), (8, 99, 40.0)], "userid long, itemid long, percent double")
    prof = spark.createDataFrame([(7, "country", "BR"), (8, "country", "")], "userid long, field string, profile_value string")
    groups = spark.createDataFrame([], "userid long, groupid long")
    got = {(r.userid, r.moduleid): (r.available, list(r.failed_rules))
           for r in evaluate_access(rm, rules, pct, prof, groups, 0).collect()}
    assert got == {(7, 1): (True, []), (8, 1): (False, [10, 11]), (7, 2): (True, [])}


def test_sync_adds_and_removes_only_synced_enrolments(spark):
    members = spark.createDataFrame([(1, 7), (1, 8)], "cohortid long, userid long")
    links = spark.createDataFrame([(5, 1)], "courseid long, cohortid long")
    meta = spark.createDataFrame([(6, 5)], "courseid long, parentid long")
    parent = spark.createDataFrame([(5, 7, 5), (5, 9, 3)], "courseid long, userid long, roleid long")
    desired = desired_enrolments(members, links, meta, parent, excluded_roles=(3,))
    current = spark.createDataFrame([(5, 7, 5, "enrol_cohort"), (5, 10, 5, "enrol_cohort"), (5, 11, 5, "enrol_manual")],
                                    "courseid long, userid long, roleid long, component string")
    got = sorted(tuple(r) for r in sync_membership(desired, current).collect())
    assert got == [("add", 5, 8, 5, "enrol_cohort"), ("add", 6, 7, 5, "enrol_meta"), ("remove", 5, 10, 5, "enrol_cohort")]


def test_retention_uses_each_parents_keep_days(spark):
    day = 86400
    rows = spark.createDataFrame([(1, 1, 100 * day), (2, 1, 90 * day), (3, 2, 1), (4, 3, 1)],
                                 "id long, chatid long, timestamp long")
    parents = spark.createDataFrame([(1, 7), (2, 0)], "id long, keepdays long")
    kept = sorted(r.id for r in retention_by_parent(rows, parents, as_of=101 * day).collect())
    assert kept == [1, 3, 4]


def test_prediction_feedback_counts(spark):
    models = spark.createDataFrame([(1, "a", True), (2, "b", False)], "modelid long, target string, enabled boolean")
    preds = spark.createDataFrame([(10, 1), (11, 1)], "predictionid long, modelid long")
    acts = spark.createDataFrame([(10, 7, "fixed"), (10, 8, "notuseful"), (11, 7, "incorrectlyflagged")],
                                 "predictionid long, userid long, actionname string")
    got = {r.modelid: tuple(r)[2:] for r in prediction_feedback(models, preds, acts).collect()}
    assert got == {1: (True, 2, 3, 1, 1), 2: (False, 0, 0, 0, 0)}
