"""Stages of the corpus pipeline."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_documents_stay_if_no_language_can_be_learned(spark):
    docs = spark.createDataFrame([(1, "A clean text", None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]


def test_a_text_in_many_languages_stays(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    parts = docs.filter("length(text) > 1000").groupBy("lang").agg(F.first(F.substring("text", 1, 1000)).alias("part"))
    mixed = parts.filter("lang is not null").agg(F.lit(-1).cast(docs.schema["doc_id"].dataType).alias("doc_id"), F.concat_ws(" ", F.collect_list("part")).alias("text"), F.lit(None).cast("string").alias("lang"))
    kept = corpus_pipeline.keep_known_languages(spark, docs.union(mixed), "")
    assert kept.filter("doc_id = -1").count() == 1
