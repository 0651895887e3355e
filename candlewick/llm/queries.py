"""The text operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from candlewick.llm import jaccard_join, mixing, main_text, packing, secret_scan, suffix_tree, toxicity, winnowing
from candlewick.llm.tables import remainder, stored
from candlewick.session import job_dir
from candlewick.sources.tables import read_table

LIKELY_TOXIC = 0.3
#: The token that ends each document in packed sequences.
END_OF_DOCUMENT = 2


def score_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a suffix tree of the others: every seventh, by a hash
    of its id, is held out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = remainder(F.col("doc_id"), 7) == 2
    scored = suffix_tree.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def toxicity_lexicon(docs: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """A lexicon learned from the labelled documents, but for a quarter held out by a hash."""
    labels = labels.where(remainder(F.col("doc_id"), 4) != 2).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    return toxicity.learn_lexicon(docs.select("doc_id", "text").join(labels, "doc_id"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, and whether it is judged so."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.with_toxicity(docs, toxicity_lexicon(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", (remainder(F.col("doc_id"), 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= LIKELY_TOXIC).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of similar texts each document belongs to."""
    return jaccard_join.similar_classes(read_table(spark, tables_dir, "documents"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes of each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                           (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text.extract_main_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark passages each document holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = winnowing.contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def find_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document, found through a new ledger."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scanned = secret_scan.scan_versions(docs, job_dir(spark, "secret-ledger"))
    base = ("assign", "access", "hex")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scanned.select("doc_id", *map(count, base), F.sha2(secret_scan.spans_text(
        F.filter("findings", lambda f: f["kind"].isin(*base))), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("findings")).alias("spans"))


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every tokenized document lies in sequences of 1,024 tokens.
    ``tokenizer_dir`` defaults to the folder that TOKENIZER_DIR names."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(docs, tokenizer, END_OF_DOCUMENT)
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces")
    return packing.pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
