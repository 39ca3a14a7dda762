"""Competencies, rubric and peer-assessment grading, activity access rules and the gradebook
export, each for every user and activity in one job.

Inputs are plain DataFrames so that a platform's own tables (competency frameworks, rubric
fillings, workshop assessments, access rules) plug in directly. All work is joins on keys and
grouped aggregates; no job compares every user with every other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlytics.config import ROLE_STUDENT
from learnlytics.operators.grades import DEFAULT_LETTERS, current_grades
from learnlytics.operators.roles import course_roster
from learnlytics.sources.tables import Tables


# ---------------------------------------------------------------- competencies

def competency_rollup(competencies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per user and competency they were rated on or whose child they were rated on: ``met``
    when the user is proficient in every direct child (relational division by counting). A
    competency without children is not met.

    ``competencies``: ``(id, parentid)``, parent 0 at the top. ``ratings``: ``(userid,
    competencyid, proficient)``.
    """
    children = (competencies.filter(F.col("parentid") != 0)
                .groupBy(F.col("parentid").alias("competencyid")).agg(F.count("*").alias("children")))
    parent_of = competencies.select(F.col("id").alias("child"), F.col("parentid").alias("competencyid"))
    child_ratings = (ratings.withColumnRenamed("competencyid", "child").join(parent_of, "child")
                     .filter(F.col("competencyid") != 0)
                     .groupBy("userid", "competencyid")
                     .agg(F.count_distinct(F.when(F.col("proficient"), F.col("child"))).alias("proficient_children")))
    rated = ratings.select("userid", "competencyid").distinct()
    pairs = rated.unionByName(child_ratings.select("userid", "competencyid")).distinct()
    out = (pairs.join(children, "competencyid", "left").join(child_ratings, ["userid", "competencyid"], "left")
           .select("userid", "competencyid",
                   F.coalesce("children", F.lit(0)).cast("long").alias("children"),
                   F.coalesce("proficient_children", F.lit(0)).cast("long").alias("proficient_children")))
    return out.withColumn("met", (F.col("children") > 0) & (F.col("proficient_children") == F.col("children")))


def competency_stats(course_competencies: DataFrame, ratings: DataFrame, roster: DataFrame, k: int = 3) -> DataFrame:
    """Per course and student: the course's competency count, the student's proficient count,
    and the course's ``k`` least proficient competencies (lowest share of proficient students,
    ties to the lower id).

    ``course_competencies``: ``(courseid, competencyid)``; ``ratings``: ``(courseid, userid,
    competencyid, proficient)``; ``roster``: ``(courseid, userid)``.
    """
    counts = course_competencies.groupBy("courseid").agg(F.count_distinct("competencyid").alias("competencies"))
    rated = ratings.join(course_competencies, ["courseid", "competencyid"], "left_semi").join(
        roster, ["courseid", "userid"], "left_semi")
    per_user = rated.groupBy("courseid", "userid").agg(
        F.count_distinct(F.when(F.col("proficient"), F.col("competencyid"))).alias("proficient"))
    students = roster.groupBy("courseid").agg(F.count("*").alias("_students"))
    share = (course_competencies.join(
        rated.filter("proficient").groupBy("courseid", "competencyid").agg(F.count_distinct("userid").alias("_p")),
        ["courseid", "competencyid"], "left")
        .join(students, "courseid", "left")
        .withColumn("_share", F.try_divide(F.coalesce("_p", F.lit(0)).cast("double"), F.col("_students"))))
    w = Window.partitionBy("courseid").orderBy(F.col("_share").asc_nulls_first(), "competencyid")
    least = (share.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
             .groupBy("courseid").agg(F.sort_array(F.collect_list(F.struct("_r", "competencyid"))).alias("_l"))
             .select("courseid", F.transform("_l", lambda s: s["competencyid"]).alias("least_proficient")))
    return (roster.join(counts, "courseid", "left").join(per_user, ["courseid", "userid"], "left")
            .join(least, "courseid", "left")
            .select("courseid", "userid", F.coalesce("competencies", F.lit(0)).cast("long").alias("competencies"),
                    F.coalesce("proficient", F.lit(0)).cast("long").alias("proficient"), "least_proficient"))


# ---------------------------------------------------------------- rubrics

def rubric_grade(levels: DataFrame, fillings: DataFrame, max_grades: DataFrame, lock_zero: bool = False) -> DataFrame:
    """Per assessed submission: the rubric score (sum of chosen levels) scaled to the activity's
    maximum grade.

    ``levels``: ``(moduleid, criterionid, levelid, score)``; ``fillings``: ``(moduleid, userid,
    criterionid, levelid)``; ``max_grades``: ``(moduleid, grademax)``. The fraction is
    ``score / max`` with ``lock_zero``, else ``(score - min) / (max - min)``, where min and max
    sum each criterion's lowest and highest level.
    """
    bounds = (levels.groupBy("moduleid", "criterionid").agg(F.min("score").alias("lo"), F.max("score").alias("hi"))
              .groupBy("moduleid").agg(F.sum("lo").alias("min_score"), F.sum("hi").alias("max_score")))
    chosen = (fillings.join(levels, ["moduleid", "criterionid", "levelid"])
              .groupBy("moduleid", "userid").agg(F.sum("score").alias("score")))
    d = T.DecimalType(20, 5)
    s, lo, hi = F.col("score").cast(d), F.col("min_score").cast(d), F.col("max_score").cast(d)
    fraction = F.try_divide(s, hi) if lock_zero else F.try_divide(s - lo, hi - lo)
    return (chosen.join(bounds, "moduleid").join(max_grades, "moduleid")
            .select("moduleid", "userid", F.col("score").cast(d).alias("score"),
                    F.round(fraction * F.col("grademax").cast(d), 5).cast(T.DecimalType(10, 5)).alias("grade")))


# ---------------------------------------------------------------- workshop peer assessment

def peer_assessment_grades(assessments: DataFrame, dimensions: DataFrame, strategy: str = "accumulative",
                           mappings: DataFrame | None = None) -> DataFrame:
    """Per workshop submission: each reviewer's grade (0..100), averaged over reviewers.

    ``assessments``: ``(workshop, submission, reviewer, dimension, grade)``; ``dimensions``:
    ``(workshop, dimension, weight, maxgrade)``. ``accumulative``: weighted mean of
    ``grade / maxgrade``. ``numerrors``: a grade of 0 is an error; the weighted error count is
    mapped through ``mappings`` ``(workshop, nonegative, grade)``: the first row, by
    ``nonegative``, whose limit covers the errors, or the last row for more errors than any covers
    (no errors scores 100).
    """
    a = assessments.join(dimensions, ["workshop", "dimension"])
    if strategy == "accumulative":
        per = a.groupBy("workshop", "submission", "reviewer").agg(
            (F.sum(F.col("weight") * F.col("grade") / F.col("maxgrade")) / F.sum("weight") * 100).alias("reviewer_grade"))
    elif strategy == "numerrors":
        errors = a.groupBy("workshop", "submission", "reviewer").agg(
            F.sum(F.when(F.col("grade") == 0, F.col("weight")).otherwise(0)).alias("errors"))
        limits = errors.join(mappings, "workshop", "left")
        covered = F.col("nonegative") >= F.col("errors")
        w = Window.partitionBy("workshop", "submission", "reviewer").orderBy(
            F.desc_nulls_last(covered), F.when(covered, F.col("nonegative")).asc(), F.col("nonegative").desc())
        first = limits.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
        per = first.select("workshop", "submission", "reviewer",
                           F.when(F.col("errors") == 0, F.lit(100.0))
                           .otherwise(F.coalesce(F.col("grade").cast("double"), F.lit(0.0))).alias("reviewer_grade"))
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    return per.groupBy("workshop", "submission").agg(
        F.count("*").alias("reviewers"), F.round(F.avg("reviewer_grade"), 5).alias("grade"))


# ---------------------------------------------------------------- access rules

RULE_KINDS = ("grade", "date_from", "date_until", "group", "profile")


def evaluate_access(roster_modules: DataFrame, rules: DataFrame, grade_percents: DataFrame, profiles: DataFrame,
                    groups: DataFrame, as_of: int) -> DataFrame:
    """Per student and activity: whether every access rule of the activity lets them in at ``as_of``.

    ``roster_modules``: ``(userid, moduleid)``. ``rules``: ``(moduleid, ruleid, kind, negate,
    itemid, min_percent, max_percent, time, groupid, field, op, value)``; kinds are a grade in
    ``[min, max)`` on another item, a date from or until, group membership, and a profile test
    (``equals``, ``contains``, ``starts_with``, ``is_empty``; case-insensitive). ``negate``
    inverts a rule. ``grade_percents``: ``(userid, itemid, percent)``; ``profiles``:
    ``(userid, field, profile_value)``; ``groups``: ``(userid, groupid)``. Activities without rules
    are open. Returns ``(userid, moduleid, available, failed_rules)``.
    """
    checks = roster_modules.join(rules, "moduleid")
    checks = (checks.join(grade_percents, ["userid", "itemid"], "left")
              .join(profiles, ["userid", "field"], "left")
              .join(groups.withColumn("_member", F.lit(True)), ["userid", "groupid"], "left"))
    text, v = F.lower(F.coalesce(F.col("profile_value"), F.lit(""))), F.lower(F.coalesce(F.col("value"), F.lit("")))
    passed = (F.when(F.col("kind") == "grade", F.col("percent").isNotNull()
                     & (F.col("percent") >= F.coalesce(F.col("min_percent"), F.lit(0.0)))
                     & (F.col("max_percent").isNull() | (F.col("percent") < F.col("max_percent"))))
              .when(F.col("kind") == "date_from", F.lit(as_of) >= F.col("time"))
              .when(F.col("kind") == "date_until", F.lit(as_of) < F.col("time"))
              .when(F.col("kind") == "group", F.coalesce(F.col("_member"), F.lit(False)))
              .when(F.col("kind") == "profile",
                    F.when(F.col("op") == "equals", text == v)
                    .when(F.col("op") == "contains", text.contains(v))
                    .when(F.col("op") == "starts_with", text.startswith(v))
                    .when(F.col("op") == "is_empty", F.trim(text) == ""))
              .otherwise(F.lit(False)))
    ok = F.coalesce(passed, F.lit(False)) != F.coalesce(F.col("negate"), F.lit(False))
    verdict = (checks.withColumn("_ok", ok).groupBy("userid", "moduleid")
               .agg(F.bool_and("_ok").alias("available"),
                    F.sort_array(F.collect_list(F.when(~F.col("_ok"), F.col("ruleid")))).alias("failed_rules")))
    return (roster_modules.join(verdict, ["userid", "moduleid"], "left")
            .select("userid", "moduleid", F.coalesce("available", F.lit(True)).alias("available"),
                    F.coalesce("failed_rules", F.array().cast("array<long>")).alias("failed_rules")))


# ---------------------------------------------------------------- gradebook export

def gradebook_matrix(grade: DataFrame, course_module: DataFrame, role_assignment: DataFrame, context: DataFrame,
                     account: DataFrame, course_id: int, items: list[int] | None = None, display: str = "real",
                     decimals: int = 2, only_active: bool = True) -> DataFrame:
    """One row per student of a course, one column ``item_<id>`` per chosen grade item.

    ``display`` is ``real`` (the grade), ``percentage`` (of the item maximum, with '%') or
    ``letter``; values are rounded half up to ``decimals``. The item list is explicit (by
    default the course's graded items), so the pivot needs no extra pass to find its columns.
    """
    if items is None:
        items = sorted(r.id for r in course_module.filter((F.col("course") == course_id)
                                                            & F.col("gradepass").isNotNull())
                       .select("id").collect())
    roster = course_roster(role_assignment, context, [ROLE_STUDENT]).filter(F.col("courseid") == course_id)
    if only_active:
        active = account.filter(~F.col("deleted") & ~F.col("suspended")).select(F.col("id").alias("userid"))
        roster = roster.join(active, "userid", "left_semi")
    cur = current_grades(grade).filter(F.col("itemid").isin(items)) if items else current_grades(grade).limit(0)
    pct = F.col("finalgrade") / F.col("rawgrademax") * 100
    if display == "real":
        value = F.round(F.col("finalgrade"), decimals).cast("string")
    elif display == "percentage":
        value = F.concat(F.round(pct, decimals).cast(T.DecimalType(20, decimals)).cast("string"), F.lit("%"))
    elif display == "letter":
        value = F.lit(None).cast("string")
        for letter, bound in reversed(DEFAULT_LETTERS):
            value = F.when(pct >= bound, F.lit(letter)).otherwise(value)
    else:
        raise ValueError(f"unknown display {display!r}")
    cells = cur.join(roster, "userid", "left_semi").select("userid", "itemid", value.alias("v"))
    wide = cells.groupBy("userid").pivot("itemid", items).agg(F.first("v"))
    out = roster.select("userid").join(wide, "userid", "left")
    return out.select("userid", *[F.col(f"`{i}`").alias(f"item_{i}") for i in items])


def gradebook_matrix_job(spark: SparkSession, root: str, course_id: int = 2, display: str = "percentage",
                         decimals: int = 1) -> DataFrame:
    t = Tables(spark, root)
    return gradebook_matrix(t.grade, t.course_module, t.role_assignment, t.context, t.account, course_id,
                            display=display, decimals=decimals)
