"""Mix the documents of several sources to target sizes by systematic sampling.

A document's expected number of copies is its source's target over its source's size.
Running sums of that number are shifted by one random offset per source, and the document
is taken once for every whole number its interval crosses. Documents stand in order of
size class within a source, so the words taken stay close to the target.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window, functions as F

from candlewick.llm.tables import with_fields

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
LIMIT = 2.0


def n_words(text: Column) -> Column:
    """Words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   limit: float = LIMIT) -> DataFrame:
    """``sizes`` (source, source_size; one row per source) with each source's ``target``.

    Sources in code-point order, null last, take ``weights`` in turn and share ``share``
    times the whole size. No target exceeds ``limit`` times its source's size; what that
    leaves over is shared again by weight. In order of size per weight, the sources at
    their limit come first, so running sums find them without repeated sharing.
    """
    ranked = (sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
              .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                 ((F.col("rank") - 1) % len(weights) + 1).cast("int")))
              .withColumn("most", F.col("source_size") * F.lit(limit)))
    everything = Window.partitionBy()
    by_ratio = Window.orderBy(F.col("most") / F.col("weight"), "rank")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * F.lit(share)
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    full = ranked.withColumn("full", level * F.col("weight") >= F.col("most")).withColumn("total", total)
    rest = F.col("total") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(everything)
    return full.select("source", "source_size",
                       F.when(F.col("full"), F.col("most"))
                       .otherwise(F.col("weight") * F.try_divide(rest, open_weight)).alias("target"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text",
                size: Column | None = None, seed: int = 0) -> DataFrame:
    """Every row of ``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how
    often the mix takes it (0 to 2).

    Null texts have size 0; null sources form one source. The result depends on the rows
    and ``seed`` alone; of rows equal in id and size, any may get a copy first. Input columns
    named like an output are replaced. Repeat a row ``copies`` times to get the mix's rows.
    """
    source, key = F.col(f"row.{source_column}"), F.col(f"row.{id_column}")
    rows = (docs.withColumn("_size", (n_words(F.col(text_column)) if size is None else size).cast("long"))
            .select(F.struct(*docs.columns).alias("row"), F.col("_size").alias("size")))
    sizes = rows.groupBy(source.alias("source")).agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(sizes.select("source", "source_size"))
    # A source is cut into parts by size class and hash, so that no task holds all of it;
    # the parts' row counts give each part its place in the source's order.
    n_parts = max(1, isqrt(rows.count()) // 16)
    rows = (rows.withColumn("source", source)
            .withColumn("level", F.floor(F.log2(F.col("size") + 1.0) * 8).cast("int"))
            .withColumn("part", F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(n_parts))))
    place = Window.partitionBy("source").orderBy("level", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy("source", "level", "part").agg(F.count("*").alias("n"))
             .withColumn("start", F.coalesce(F.sum("n").over(place), F.lit(0))))
    offset = F.shiftrightunsigned(F.xxhash64("source", F.lit(seed)), 11) / F.lit(float(1 << 53))
    starts = (parts.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
              .select("name", F.col("level").alias("of_level"), F.col("part").alias("of_part"), "start", "source_size",
                      "target", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate"),
                      offset.alias("offset")))
    within = Window.partitionBy("source", "level", "part").orderBy("size", key)
    joined = (rows.withColumn("place", F.row_number().over(within))
              .join(starts, F.col("source").eqNullSafe(F.col("name")) & (F.col("level") == F.col("of_level"))
                    & (F.col("part") == F.col("of_part"))))
    upto = F.col("start") + F.col("place")
    copies = F.floor(upto * F.col("rate") + F.col("offset")) - F.floor((upto - 1) * F.col("rate") + F.col("offset"))
    fields = {"size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"), "copies": copies}
    return joined.select(*with_fields("row", rows, fields))


def repeated(mixed: DataFrame) -> DataFrame:
    """The rows of the mix: each row of ``mix_sources`` as often as it is taken."""
    return (mixed.where("copies > 0").withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))))
            .drop("copies"))
