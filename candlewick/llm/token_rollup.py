"""Keep token counts by source, language and tokenizer version up to date from changes.

Every batch of changes becomes signed counts: an insert adds a document's tokens, a delete
takes them away, and a revision does both. Only their sums per group are stored, in one
folder per batch. Committing a batch again replaces its folder, so a retry changes nothing.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from pathlib import PurePath

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, functions as F

#: How this family of byte-pair vocabularies splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
GROUP = ["source", "lang", "tokenizer"]
ROLLUP = "source string, lang string, tokenizer string, documents long, tokens long, batch string"


def with_token_counts(docs: DataFrame, ranks_file: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``tokenizer`` (the rank file's name) and ``n_tokens``; 0 for null texts.
    The file is read once, here, and sent to the tasks."""
    with open(ranks_file, "rb") as lines:
        ranks = lines.read()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, shared.value.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        for texts in batches:
            yield pd.Series([len(encoding.encode_ordinary(text or "")) for text in texts], dtype="int64")

    return docs.withColumn("tokenizer", F.lit(PurePath(ranks_file).stem)).withColumn("n_tokens", count(text_column))


def signed_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """The changes that turn the counted documents ``before`` into ``after``: each with
    ``documents`` and ``tokens`` to add, negative for what goes. An insert is a row of ``after``
    only, a delete one of ``before`` only, a revision one of each."""
    return (after.select(*GROUP, F.lit(1).alias("documents"), F.col("n_tokens").alias("tokens"))
            .unionByName(before.select(*GROUP, F.lit(-1).alias("documents"), (-F.col("n_tokens")).alias("tokens"))))


def commit(changes: DataFrame, rollup: str, batch: str) -> None:
    """Store a batch's sums under ``rollup``, in place of an earlier attempt at it."""
    (changes.groupBy(*GROUP).agg(F.sum("documents").cast("long").alias("documents"), F.sum("tokens").alias("tokens"))
     .withColumn("batch", F.lit(batch)).write.partitionBy("batch").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(rollup))


def totals(spark: SparkSession, rollup: str) -> DataFrame:
    """Current documents and tokens per group, over all batches; emptied groups are left out."""
    return (spark.read.schema(ROLLUP).parquet(rollup).groupBy(*GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0 OR tokens <> 0"))
