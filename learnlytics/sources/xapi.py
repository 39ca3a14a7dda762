"""Validation of incoming learning statements (xAPI JSON), in batch or as a stream.

Each payload is parsed once with ``from_json`` and checked by column expressions, so the same
function serves a batch DataFrame and a streaming one. Every failed rule is listed by name:

- ``not_json_object``: the payload is not a JSON object (other rules are then not checked);
- ``missing_actor``, ``missing_verb_id``, ``missing_object``;
- ``invalid_actor_type``: actor ``objectType`` other than Agent or Group (absent means Agent);
- ``invalid_object_type``: object ``objectType`` other than Activity, Agent or Group (absent
  means Activity);
- ``invalid_interaction_type``: a definition ``interactionType`` outside the eleven kinds;
- ``invalid_attachment``: an attachment without ``usageType``, ``display``, ``contentType``, a
  numeric ``length`` or ``sha2``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.config import new_run_dir
from learnlytics.sources.tables import Tables

ACTOR_TYPES = ("Agent", "Group")
OBJECT_TYPES = ("Activity", "Agent", "Group")
# Interaction types a statement's activity definition may declare.
INTERACTION_TYPES = ("true-false", "choice", "fill-in", "long-fill-in", "matching", "performance",
                     "sequencing", "likert", "numeric", "other", "compound")

STATEMENT = ("id string, actor struct<objectType: string, name: string, account: struct<name: string>>, "
             "verb struct<id: string>, "
             "object struct<objectType: string, id: string, definition: struct<interactionType: string>>, "
             "attachments array<string>")


def _attachment_ok(a):
    def has(key):
        return F.get_json_object(a, f"$.{key}").isNotNull()
    length = F.from_json(a, "length double", {"allowNonNumericNumbers": "false"})["length"]
    return has("usageType") & has("display") & has("contentType") & has("sha2") & length.isNotNull()


def validate_statements(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``valid``, ``reasons`` and the statement id, actor name and verb id to each row."""
    s = F.from_json(F.col(payload), STATEMENT)
    is_object = F.json_object_keys(F.col(payload)).isNotNull()
    checks = [
        ("missing_actor", s["actor"].isNull()),
        ("missing_verb_id", s["verb"]["id"].isNull()),
        ("missing_object", s["object"].isNull()),
        ("invalid_actor_type", s["actor"].isNotNull()
         & ~F.coalesce(s["actor"]["objectType"], F.lit("Agent")).isin(*ACTOR_TYPES)),
        ("invalid_object_type", s["object"].isNotNull()
         & ~F.coalesce(s["object"]["objectType"], F.lit("Activity")).isin(*OBJECT_TYPES)),
        ("invalid_interaction_type", s["object"]["definition"]["interactionType"].isNotNull()
         & ~s["object"]["definition"]["interactionType"].isin(*INTERACTION_TYPES)),
        ("invalid_attachment", F.coalesce(F.exists(s["attachments"], lambda a: ~_attachment_ok(a)), F.lit(False))),
    ]
    failed = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks]))
    reasons = F.when(~is_object, F.array(F.lit("not_json_object"))).otherwise(failed)
    return (df.withColumn("_s", s).withColumn("reasons", reasons)
            .withColumn("valid", F.size("reasons") == 0)
            .withColumn("statement_id", F.when(is_object, F.col("_s.id")))
            .withColumn("actor_name", F.when(is_object, F.coalesce(F.col("_s.actor.name"),
                                                                   F.col("_s.actor.account.name"))))
            .withColumn("verb", F.when(is_object, F.col("_s.verb.id")))
            .drop("_s"))


def ingest_xapi(spark: SparkSession, statements: DataFrame, out_dir: str) -> DataFrame:
    """Write valid statements and quarantine rejected ones with their reasons; return the verdicts."""
    checked = validate_statements(statements)
    verdict_path = os.path.join(out_dir, "verdicts")
    checked.write.mode("overwrite").parquet(verdict_path)
    verdicts = spark.read.parquet(verdict_path)
    verdicts.filter("valid").drop("reasons").write.mode("overwrite").parquet(os.path.join(out_dir, "valid"))
    verdicts.filter("NOT valid").write.mode("overwrite").parquet(os.path.join(out_dir, "rejected"))
    return verdicts.select("id", "valid", "reasons", "statement_id", "actor_name", "verb")


def ingest_xapi_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_xapi(spark, Tables(spark, root).xapi_statement, new_run_dir(spark, "xapi-ingest"))
