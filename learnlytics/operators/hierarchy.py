"""Course hierarchy: program (depth-2 category) and faculty (its depth-1 parent)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def course_hierarchy(course: DataFrame, course_category: DataFrame) -> DataFrame:
    """``course`` plus ``program_id`` and ``faculty_id``.

    The depth tests sit in the join conditions, so a course whose category is not at depth 2
    keeps its row with both ids NULL.
    """
    prog = course_category.select(F.col("id").alias("program_id"), F.col("parent").alias("_parent"),
                                  F.col("depth").alias("_pdepth"))
    fac = course_category.select(F.col("id").alias("faculty_id"), F.col("depth").alias("_fdepth"))
    c = course.alias("c")
    df = c.join(prog, (F.col("c.category") == F.col("program_id")) & (F.col("_pdepth") == 2), "left")
    df = df.join(fac, (F.col("_parent") == F.col("faculty_id")) & (F.col("_fdepth") == 1), "left")
    return df.drop("_parent", "_pdepth", "_fdepth")
