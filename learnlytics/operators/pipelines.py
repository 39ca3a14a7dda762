"""The two ETL pipelines as wholes: run one, read its marts, or clean it so that its next run starts from scratch.

Each pipeline keeps marts and watermark together in one folder per generation. A clean appends one row that names the next
generation. So all marts become empty and the watermark goes at the same moment, a stop can't leave a half-cleaned state, and
the other pipeline is not touched. Folders of earlier generations stay until the warehouse's owner removes them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.config import new_run_dir
from learnlytics.operators.engagement import user_counts
from learnlytics.operators.etl import _exists, incremental_activity_load, read_daily_mart, read_watermark
from learnlytics.operators.performance import course_performance_etl, course_performance_marts
from learnlytics.sources.tables import Tables

#: Marts of each pipeline.
MARTS = {
    "activity": ("daily_activity", "user_counts"),
    "course_performance": ("raw_log_mart", "course_activity_summary", "student_profile_mart", "student_quiz_detail",
                           "student_assignment_detail", "student_resource_access", "course_summary_mart"),
}


def _generations(warehouse: str) -> str:
    return os.path.join(warehouse, "pipeline_generations")


def pipeline_dir(spark: SparkSession, warehouse: str, pipeline: str) -> str:
    """The folder of the pipeline's current generation."""
    if pipeline not in MARTS:
        raise ValueError(f"unknown pipeline {pipeline!r}")
    generation = 0
    if _exists(spark, _generations(warehouse)):
        cleaned = spark.read.schema("pipeline string, generation long").parquet(_generations(warehouse))
        generation = cleaned.filter(F.col("pipeline") == pipeline).agg(F.coalesce(F.max("generation"), F.lit(0))).first()[0]
    return os.path.join(warehouse, pipeline, f"g{generation:06d}")


def clean_pipeline(spark: SparkSession, warehouse: str, pipeline: str) -> None:
    """Empties all marts of the pipeline and removes its watermark; cleaning again changes nothing more."""
    current = int(os.path.basename(pipeline_dir(spark, warehouse, pipeline))[1:])
    row = spark.createDataFrame([(pipeline, current + 1)], "pipeline string, generation long")
    row.coalesce(1).write.mode("append").parquet(_generations(warehouse))


def run_pipeline(spark: SparkSession, tables: Tables, warehouse: str, pipeline: str) -> DataFrame:
    """One run: everything after a clean, else from the watermark on. Returns the new watermark row."""
    folder = pipeline_dir(spark, warehouse, pipeline)
    if pipeline == "course_performance":
        return course_performance_etl(spark, tables, folder)
    user_counts(tables.role_assignment, tables.context).write.mode("overwrite").parquet(os.path.join(folder, "user_counts_etl"))
    return incremental_activity_load(spark, tables.logstore, folder)


def pipeline_marts(spark: SparkSession, warehouse: str, pipeline: str) -> dict[str, DataFrame]:
    """The pipeline's marts by name; none if it has not run since its last clean."""
    folder = pipeline_dir(spark, warehouse, pipeline)
    if pipeline == "course_performance":
        return course_performance_marts(spark, folder)
    if read_watermark(spark, folder, "activity_counts") is None:
        return {}
    return {"daily_activity": read_daily_mart(spark, os.path.join(folder, "activity_counts_daily")),
            "user_counts": spark.read.parquet(os.path.join(folder, "user_counts_etl"))}


def _sizes(spark: SparkSession, warehouse: str, pipeline: str) -> list[int]:
    marts = pipeline_marts(spark, warehouse, pipeline)
    return [marts[name].count() if name in marts else 0 for name in MARTS[pipeline]]


def clean_and_rerun(spark: SparkSession, tables: Tables, warehouse: str, pipeline: str) -> DataFrame:
    """Runs a pipeline, cleans it and runs it again; returns the rows of each mart before, in between and after."""
    run_pipeline(spark, tables, warehouse, pipeline)
    before = _sizes(spark, warehouse, pipeline)
    clean_pipeline(spark, warehouse, pipeline)
    left = _sizes(spark, warehouse, pipeline)
    run_pipeline(spark, tables, warehouse, pipeline)
    rows = zip([pipeline] * len(before), MARTS[pipeline], before, left, _sizes(spark, warehouse, pipeline))
    return spark.createDataFrame(list(rows), "pipeline string, mart string, rows_before long, rows_left long, rows_after long")


def clean_and_rerun_job(spark: SparkSession, root: str) -> DataFrame:
    """Both pipelines in one warehouse."""
    tables, warehouse = Tables(spark, root), new_run_dir(spark, "clean-rerun")
    return clean_and_rerun(spark, tables, warehouse, "activity").union(clean_and_rerun(spark, tables, warehouse, "course_performance"))
