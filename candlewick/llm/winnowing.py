"""Find benchmark passages in documents by winnowing.

Both sides are cut into overlapping runs of ``GRAM`` words. Of every ``WINDOW - GRAM + 1``
neighbouring runs, the one with the smallest hash is a fingerprint. Two texts that share
``WINDOW`` words in a row share all the runs inside, hence a fingerprint: joining the
fingerprints misses no such passage. The documents found are then compared window by
window, which extends each hit to all the words that the passages cover.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from candlewick.llm.tables import stored

#: Words are runs of ASCII letters, ASCII digits and all characters beyond ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 10
GRAM = 6
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for null."""
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.coalesce(F.array_remove(F.split(lowered, BETWEEN), ""), F.array().cast("array<string>"))


def runs(items: Column, length: int | Column, value) -> Column:
    """``value(i)`` for the start ``i`` (from 0) of every run of ``length`` neighbours."""
    starts = F.sequence(F.lit(0), F.size(items) - length)
    return F.when(F.size(items) >= length, F.transform(starts, value)).otherwise(F.array())


def fingerprints(table: DataFrame, id_column: str) -> DataFrame:
    """``id_column`` and ``fingerprint`` of every row of ``table``, which has ``words``."""
    n_runs = WINDOW - GRAM + 1
    hashed = table.select(id_column, F.transform("words", lambda w: F.xxhash64(w)).alias("h"))
    grams = hashed.select(id_column, runs(F.col("h"), GRAM, lambda i: F.xxhash64(*[
        F.get("h", i + j) for j in range(GRAM)])).alias("g"))
    return grams.select(id_column, F.explode(F.array_distinct(runs(F.col("g"), n_runs, lambda i: F.least(*[
        F.get("g", i + j) for j in range(n_runs)])))).alias("fingerprint"))


def passages(table: DataFrame, id_column: str, length: int) -> DataFrame:
    """Every run of ``length`` words as text, with its start."""
    return table.select(id_column, F.posexplode(runs(F.col("words"), length, lambda i: F.array_join(
        F.slice("words", i + 1, length), " "))).alias("start", "passage"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``id_column``, ``item_column``, ``start`` and ``length`` of every place where a window
    of a benchmark item stands in a document.

    A window is ``WINDOW`` words in a row; an item of fewer words, but not none, is one
    window. Null and empty texts have no words. Rows that repeat an id are one document.
    """
    texts = docs.select(id_column, words(F.col(text_column)).alias("words"))
    items = stored(benchmark.select(item_column, words(F.col(item_text_column)).alias("words"))
                   .where("size(words) > 0").distinct(), "benchmark-words")
    full = items.where(F.size("words") >= WINDOW)
    marks = stored(fingerprints(full, item_column).select("fingerprint").distinct(), "benchmark-fingerprints")
    found = stored(fingerprints(texts, id_column).join(marks, "fingerprint").select(id_column).distinct(), "marked-documents")
    hits = (passages(texts.join(found, id_column, "left_semi"), id_column, WINDOW)
            .join(passages(full, item_column, WINDOW).select(item_column, "passage").distinct(), "passage")
            .withColumn("length", F.lit(WINDOW)))
    # Items shorter than a window have no guaranteed fingerprint; runs of just their lengths,
    # of which there are fewer than a window has words, are looked up instead.
    for length in sorted(row[0] for row in items.where(F.size("words") < WINDOW).select(F.size("words")).distinct().collect()):
        short = passages(items.where(F.size("words") == length), item_column, length).select(item_column, "passage")
        hits = hits.unionByName(passages(texts, id_column, length).join(short.distinct(), "passage")
                                .withColumn("length", F.lit(length)))
    return hits.select(id_column, item_column, "start", "length").distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside a benchmark window), ``item_ids``
    (items with a window there, as sorted text) and ``contaminated``."""
    hits = stored(benchmark_hits(docs, benchmark, id_column, text_column), "benchmark-hits")
    # Each place covers its words up to the furthest end of the places before it.
    before = Window.partitionBy(id_column).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.groupBy(id_column, "start").agg((F.col("start") + F.max("length")).alias("end"))
    covered = (spans.withColumn("from", F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
               .groupBy(id_column).agg(F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))).alias("n_hit")))
    items = (hits.groupBy(id_column)
             .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    return (docs.select(id_column, F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
            .join(covered.join(items, id_column), id_column, "left")
            .select(id_column, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    F.col("n_hit").isNotNull().alias("contaminated")))
