"""From raw documents to training sequences: each stage reads what its predecessor kept.

Languages are identified and texts without any dropped; of equal texts and then of alike ones a single document stays;
secrets are masked; and the rest is packed into sequences. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.config import new_run_dir
from learnlytics.llm.documents import full_text, read_table
from learnlytics.llm.exact_dedup import mark_duplicates
from learnlytics.llm.language_id import UNKNOWN, language_function, train_language_network
from learnlytics.llm.near_duplicates import find_near_duplicates
from learnlytics.llm.packing import pack_documents
from learnlytics.llm.secret_scan import mask_secrets

#: A document goes if the languages of its parts are less sure than this, on average.
LEAST_SURENESS = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters or without recognisable languages.

    Without labelled documents to learn from, all documents with letters stay.
    """
    network = train_language_network(docs)
    if not network.labels:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    language = language_function(spark, network)
    found = docs.select(F.struct("*").alias("row"), language("text").alias("found"))
    return found.filter((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.sureness") >= LEAST_SURENESS)).select("row.*")


def _without(docs: DataFrame, dropped: DataFrame, digest) -> DataFrame:
    """The documents without those whose doc_id and text digest are in ``dropped``."""
    gone = dropped.toDF("_gone_id", "_gone_digest")
    return docs.join(gone, F.col("doc_id").eqNullSafe(F.col("_gone_id")) & (digest == F.col("_gone_digest")), "left_anti")


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, keeps the one with the largest doc_id."""
    marked = mark_duplicates(docs)
    return _without(docs, marked.filter("not kept").select("doc_id", "text_sha256"), F.sha2(full_text("text"), 256))


def keep_one_of_alike_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share most of their five-word shingles, keeps one."""
    marked = find_near_duplicates(docs)
    return _without(docs, marked.filter("not kept").select("doc_id", "text_md5"), F.md5(full_text("text")))


def mask_found_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces passwords, tokens and keys by a mask; every document stays."""
    masked = mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns) if "n_chars" in docs.columns else masked


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("equal texts", keep_one_of_equal_texts),
    ("alike texts", keep_one_of_alike_texts),
    ("secrets", mask_found_secrets),
    ("sequences", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents below ``sf_dir``; each result but the last is stored and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return STAGES[-1][1](spark, docs, sf_dir)
