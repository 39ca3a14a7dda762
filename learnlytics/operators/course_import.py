"""Course lists uploaded as delimited text: every line gets an outcome, and the course table its new values.

Lines apply in order, but no line waits for another: a later value of a field replaces all earlier ones, so each course takes
the last non-empty value of each field.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.config import materialize, new_run_dir
from learnlytics.operators.ordering import with_positions
from learnlytics.sources.datasets import split_fields
from learnlytics.sources.tables import Tables


def upload_outcomes(uploads: DataFrame, course: DataFrame, create: bool = False) -> DataFrame:
    """Each line but the headers with status, reason, course_id and the values it brings.

    ``uploads`` has ``(id, fileid, lineno, line)``; a file's first line names its columns. A line is found by its short name,
    which must be that of exactly one course. With ``create``, the first line of an unknown short name creates the course, whose
    id is left open here, and later lines update it. The reason of an error is the first that applies of field_count,
    no_shortname, unknown_course and ambiguous_course.
    """
    order = F.struct("fileid", "lineno", "id")
    lines = uploads.select("id", "fileid", "lineno", split_fields(F.col("line")).alias("fields"))
    heads = lines.groupBy("fileid").agg(F.min(F.struct("lineno", "id", "fields")).alias("head"))
    lines = lines.join(heads, "fileid").filter(F.col("id") != F.col("head.id"))

    def field(name):
        return F.nullif(F.get("fields", F.array_position("head.fields", F.lit(name)).cast("int") - 1), F.lit(""))

    known = course.groupBy(F.col("shortname").alias("_name")).agg(F.count("*").alias("_courses"), F.min("id").alias("course_id"))
    named = (lines.withColumn("shortname", F.nullif(F.trim(field("shortname")), F.lit("")))
             .join(known, F.col("shortname") == F.col("_name"), "left"))
    reason = (F.when(F.size("fields") != F.size("head.fields"), "field_count").when(F.col("shortname").isNull(), "no_shortname")
              .when(F.col("_courses") > 1, "ambiguous_course"))
    if not create:
        reason = reason.when(F.col("_courses").isNull(), "unknown_course")
    judged = named.withColumn("reason", reason).withColumn("order", order)
    status = F.when(F.col("reason").isNotNull(), "error").otherwise("updated")
    if create:
        new = judged.filter("reason IS NULL AND _courses IS NULL").groupBy("shortname").agg(F.min("order").alias("_first"))
        judged = judged.join(new.withColumnRenamed("shortname", "_new"), F.col("shortname") == F.col("_new"), "left")
        status = F.when(F.col("order") == F.col("_first"), "created").otherwise(status)
    return judged.select("id", "fileid", "lineno", status.alias("status"), "reason",
                         F.when(F.col("reason").isNull(), F.col("course_id")).alias("course_id"), "order", "shortname",
                         field("fullname").alias("fullname"), field("idnumber").alias("idnumber"),
                         F.when(field("visible").isin("0", "1"), field("visible") == "1").alias("visible"))


def updated_courses(outcomes: DataFrame, course: DataFrame) -> DataFrame:
    """The course table after the upload; new courses have ids from the greatest one on, and no category or dates yet."""
    good = outcomes.filter(F.col("status") != "error")
    values = [F.max_by(F.when(F.col(c).isNotNull(), F.col(c)), F.when(F.col(c).isNotNull(), F.col("order"))).alias(f"_{c}")
              for c in ("fullname", "idnumber", "visible")]
    changed = good.filter(F.col("course_id").isNotNull()).groupBy(F.col("course_id").alias("id")).agg(*values)
    taken = {c: F.coalesce(f"_{c}", c).alias(c) for c in ("fullname", "idnumber", "visible")}
    kept = course.join(changed, "id", "left").select(*[taken.get(c, F.col(c)) for c in course.columns])
    new = with_positions(good.filter(F.col("course_id").isNull()).groupBy("shortname").agg(*values), ["shortname"], name="_place")
    last = course.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    given = {"id": F.lit(last) + F.col("_place"), "shortname": F.col("shortname"), "fullname": F.coalesce("_fullname", "shortname"),
             "idnumber": F.col("_idnumber"), "visible": F.coalesce("_visible", F.lit(True)), "enablecompletion": F.lit(False)}
    return kept.union(new.select(*[given.get(f.name, F.lit(0)).cast(f.dataType).alias(f.name) for f in course.schema.fields]))


def import_courses(spark: SparkSession, uploads: DataFrame, course: DataFrame, out_dir: str, create: bool = False) -> DataFrame:
    """Writes the new ``course`` table, the ``rejected`` lines and the ``totals`` below ``out_dir``; returns all outcomes."""
    outcomes = materialize(upload_outcomes(uploads, course, create))
    updated_courses(outcomes, course).write.parquet(os.path.join(out_dir, "course"))
    rejected = outcomes.filter(F.col("status") == "error").select("id", "fileid", "lineno", "reason")
    rejected.join(uploads.select("id", "line"), "id").write.parquet(os.path.join(out_dir, "rejected"))
    outcomes.agg(F.count("*").alias("lines"), *[F.count_if(F.col("status") == s).alias(n) for s, n in (
        ("updated", "updated"), ("created", "created"), ("error", "errors"))]).write.parquet(os.path.join(out_dir, "totals"))
    return outcomes.select("id", "fileid", "lineno", "status", "reason", "course_id")


def import_courses_job(spark: SparkSession, root: str, create: bool = False) -> DataFrame:
    t = Tables(spark, root)
    return import_courses(spark, t.course_upload, t.course, new_run_dir(spark, "course-import"), create)
