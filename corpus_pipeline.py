"""Prepare a training corpus from a folder's documents, stage by stage.

Each stage takes the documents that the one before kept, as written to shared storage, and
returns a DataFrame with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from candlewick.llm import jaccard_join, mixing, secret_scan, toxicity, winnowing
from candlewick.llm.queries import LIKELY_TOXIC, toxicity_lexicon
from candlewick.llm.tables import stored
from candlewick.session import job_dir
from candlewick.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not judged toxic."""
    lexicon = toxicity_lexicon(docs, read_table(spark, tables_dir, "labels"))
    scored = toxicity.with_toxicity(docs, lexicon, score_column="_toxicity")
    return scored.where(F.col("_toxicity") < LIKELY_TOXIC).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of similar texts: the one with the smallest id. Ids must be unique, but for
    rows that repeat each other, of which one stays. Documents without an id only give way to equal ones."""
    others = jaccard_join.similar_classes(docs).where(F.col("doc_id") != F.col("class_id")).select("doc_id")
    kept = docs.join(others, "doc_id", "left_anti").withColumn("_text_hash", F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", "_text_hash"]).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    hits = winnowing.benchmark_hits(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(hits.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with ``[secret]`` in place of secrets and ``n_chars`` counted anew."""
    scanned = secret_scan.scan_versions(docs, job_dir(spark, "secret-ledger"))
    clean = scanned.withColumn("text", secret_scan.redacted(F.col("text"), F.col("findings")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as a weighted mix of their sources takes them."""
    return mixing.repeated(mixing.mix_sources(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus made from the folder's documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
