"""Shared defaults and the working folder used by jobs that write marts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Default reporting cut-off for jobs that need "now": 2024-07-01 00:00:00 UTC.
REPORT_AS_OF = 1719792000

# Default time of predictions, at which some courses have ended and others run: 2024-05-01 00:00:00 UTC.
PREDICTION_AS_OF = 1714521600

# Role ids of the platform: manager, editing teacher, non-editing teacher, student.
ROLE_MANAGER = 1
ROLE_EDITING_TEACHER = 3
ROLE_TEACHER = 4
ROLE_STUDENT = 5

# Context levels: system, user, category, course, module.
LEVEL_SYSTEM = 10
LEVEL_USER = 30
LEVEL_CATEGORY = 40
LEVEL_COURSE = 50
LEVEL_MODULE = 70

SITE_COURSE_ID = 1
GUEST_USER_ID = 1
ADMIN_USER_ID = 2


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for marts and checkpoints: the cluster's ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage (HDFS, object store). Only in local
    mode, when nothing is set, a private folder is created and registered as the
    checkpoint directory.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        path = tempfile.mkdtemp(prefix="learnlytics-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir()
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "learnlytics", f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Iterative estimators pass over their input many times; without this each pass would redo
    the whole plan (log scan, joins, aggregates). A checkpoint is reliable storage, so a lost
    executor does not force the plan to rerun either.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
