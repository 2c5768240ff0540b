"""The corpus operators applied to whole tables: ``documents``, ``labels``, ``pages`` and ``benchmark``.

Each function takes a Spark session and the folder that holds the tables.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.llm import backoff, bpe, decontamination, jaccard, language, middle, neighbours, outliers, secrets, toxicity, warc
from tidyframe.llm.training import held_out
from tidyframe.plans.workspace import checkpoint_root, job_folder
from tidyframe.sources.files import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def vocabulary_path(folder: str | None = None) -> str:
    """The multilingual rank file in a folder of tokenizers, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels without those of the documents held out for testing."""
    return read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean log-probability of every document's words under the corpus's own backoff model."""
    return backoff.backoff_scores(read_table(spark, tables_dir, "documents"), job_folder(spark, "backoff", fresh=True))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.learn_toxicity(docs, _training_labels(spark, tables_dir))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes they decode to."""
    return bpe.token_digests(read_table(spark, tables_dir, "documents"), vocabulary_path())


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return jaccard.near_duplicates(read_table(spark, tables_dir, "documents"), job_folder(spark, "near-duplicates", fresh=True))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return outliers.quality_report(read_table(spark, tables_dir, "documents"), job_folder(spark, "quality-rules", fresh=True))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, voted by labelled documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = neighbours.learn_quality(docs, _training_labels(spark, tables_dir))
    scored = neighbours.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document, scanned into a new ledger."""
    ledger = posixpath.join(job_folder(spark, "secrets", fresh=True), "ledger")
    return secrets.secret_report(read_table(spark, tables_dir, "documents"), ledger)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from normalised WARC archives."""
    return warc.archive_pages(read_table(spark, tables_dir, "pages"), job_folder(spark, "archives", fresh=True))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items."""
    checkpoint_root(spark)
    return decontamination.contamination_report(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by profiles of those that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    profiles = language.learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    return language.identify_languages(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and restored from that."""
    return middle.middle_report(read_table(spark, tables_dir, "documents"))
