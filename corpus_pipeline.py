"""A training corpus from raw documents: identify, de-duplicate, decontaminate, redact and tokenise.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, in the columns of
``docs``; the last returns token ids. Between stages the documents are written as Parquet.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyframe.functions.columns import col
from tidyframe.llm import bpe, decontamination, jaccard, language, secrets
from tidyframe.llm.queries import vocabulary_path
from tidyframe.plans.workspace import checkpoint_root, job_folder
from tidyframe.sources.files import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """The text, and all other columns in one, so that no operator's columns can clash with the documents'."""
    return docs.select(F.struct(*[col(c) for c in docs.columns if c != "text"]).alias("document"), "text")


def _unpacked(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them changed."""
    own = {c: F.col("text") if c == "text" else F.col("document")[c] for c in docs.columns}
    return rows.select(*[changed.get(c, value).alias(c) for c, value in own.items()])


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without any letter; a missing language is filled in if any document names one.

    Repeated rows stay. Of languages that are equally near, the first by name is taken.
    """
    lettered = _packed(docs).where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(lettered, language.learn_profiles(docs.select("doc_id", "lang", "text")))
    known = F.when(F.col("lang_pred") != language.UNKNOWN, F.col("lang_pred"))
    return _unpacked(found, docs, lang=F.coalesce(F.col("document")["lang"], known))


def _with_row_keys(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packed documents with a ``row`` key that is the same whenever they are read.

    Rows of files are told apart by their place there. Other tables are written first.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("number"))
    try:
        return docs.select(F.struct(*[col(c) for c in docs.columns if c != "text"]).alias("document"), "text", place.alias("row"))
    except AnalysisException:
        docs.write.parquet(path := posixpath.join(folder, "documents"))
        return _with_row_keys(spark, spark.read.parquet(path), folder)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id; those without an id come last.

    Ids may be missing or repeated. Texts without words are never duplicates.
    """
    folder = job_folder(spark, "near-duplicates", fresh=True)
    keyed = _with_row_keys(spark, docs, folder)
    order = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), F.col("document.doc_id").alias("doc_id"), "row")
    groups = jaccard.near_duplicates(keyed.select(order.alias("doc_id"), "text"), folder)
    copies = groups.where("doc_id.row != component_id.row").select("doc_id.row")
    return _unpacked(keyed.join(copies, "row", "left_anti"), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items; texts without words and repeated rows stay."""
    checkpoint_root(spark)
    checked = decontamination.contamination(_packed(docs), read_table(spark, tables_dir, "benchmark"))
    return _unpacked(checked.where("not contaminated"), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a placeholder; null texts stay null, and no row is dropped."""
    ledger = posixpath.join(job_folder(spark, "secrets", fresh=True), "ledger")
    found = secrets.with_secrets(_packed(docs), ledger)
    clean = F.when(F.size("spans") > 0, secrets.redact(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    redacted = found.withColumn("text", clean)
    return _unpacked(redacted, docs, n_chars=F.length("text").cast("long"))


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, as packed little-endian unsigned 32-bit integers; none for null and empty texts."""
    coded = bpe.encode(docs.select("doc_id", "text", "lang", "source"), F.col("text"), vocabulary_path())
    return coded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("identify language", identify_language),
    ("drop near duplicates", drop_near_duplicates),
    ("drop contaminated", drop_contaminated),
    ("redact secrets", redact_secrets),
    ("tokenise", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs, folder = read_table(spark, tables_dir, "documents"), job_folder(spark, "corpus", fresh=True)
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(path := posixpath.join(folder, f"stage-{number}"))
        docs = spark.read.parquet(path)
    return docs
