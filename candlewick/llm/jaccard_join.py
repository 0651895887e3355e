"""Join texts whose sets of word n-grams have a high Jaccard similarity.

Every text gets 128 MinHash values over its shingles of five words. Texts that agree on
a whole band of five values meet in a bucket. There, pairs are compared 16 values at a
time: with m of n values equal and a flat prior, the similarity has a Beta(m+1, n-m+1)
posterior, and a pair is dropped once the posterior chance of reaching the threshold
falls below a tolerance.

What survives connects texts into groups of candidates. Only then are the shingles sent, once
to each group and not to every bucket, and the group's remaining pairs are verified on them.
Every pair that reaches the threshold counts as a link of both texts. Only links that connect
a group leave a task, not all its pairs. Equal texts are one node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from candlewick.llm.tables import stored
from candlewick.llm.token_hashes import byte_blocks, shingle_hashes, word_hashes

THRESHOLD = 0.8
SHINGLE_WORDS = 5
HASHES = 128
BAND = 5
STEP = 16
TOLERANCE = 1e-3
#: A larger bucket or group is cut into blocks of about this many texts or bytes, and each pair
#: of blocks is compared on its own.
BLOCK_TEXTS = 2000
BLOCK_BYTES = 64 << 20


def reaches(matches: int, n: int, threshold: float) -> float:
    """Posterior chance that the similarity is at least ``threshold``."""
    return sum(comb(n + 1, j) * threshold ** j * (1 - threshold) ** (n + 1 - j) for j in range(matches + 1))


def match_bounds(threshold: float, chance: float) -> list[int]:
    """After each step, the fewest matches with a posterior chance of at least ``chance``."""
    return [next((m for m in range(n + 1) if reaches(m, n, threshold) >= chance), n + 1)
            for n in range(STEP, HASHES + 1, STEP)]


def minhashes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of MinHash values for every row that has shingles."""
    random = np.random.default_rng(20240229)
    multipliers = random.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
    offsets = random.integers(0, 1 << 32, HASHES, dtype=np.uint32)
    x, starts = (shingles >> np.uint64(32)).astype(np.uint32), bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(starts), HASHES), np.uint32)
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat(x * multipliers[k] + offsets[k], starts)
    return out


def band_keys(values: np.ndarray) -> np.ndarray:
    """The hash of each band of every row of MinHash values."""
    keys = np.zeros((len(values), HASHES // BAND), np.uint64)
    for i in range(BAND):
        keys = (keys ^ values[:, i:HASHES // BAND * BAND:BAND]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys


def signatures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``copy_key`` (equal for equal texts), ``n_bytes``, ``signature`` and the hashes
    of its ``bands``; the last two are null for a text without words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in byte_blocks(batch.column(3)):
                rows = len(bounds) - 1
                shingles, ends = shingle_hashes(*word_hashes(data, bounds), SHINGLE_WORDS)
                filled = np.diff(ends) > 0
                signature, bands = [None] * rows, [None] * rows
                if filled.any():
                    values = minhashes(shingles, ends)
                    for row, value, key in zip(np.flatnonzero(filled), values, band_keys(values).view(np.int64), strict=True):
                        signature[row], bands[row] = value.tobytes(), key
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(i).slice(first, rows) for i in range(3)],
                     pa.array(signature, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    ["id", "copy_key", "n_bytes", "signature", "bands"])

    source = docs.select(F.col(id_column).alias("id"),
                         F.md5(F.coalesce(text_column, F.lit("")).cast("binary")).alias("copy_key"),
                         F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
                         F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(sign, f"id {kind}, copy_key string, n_bytes long, signature binary, bands array<bigint>")


def shingle_sets(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id`` and ``shingles``, the sorted distinct shingle hashes of its text."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in byte_blocks(batch.column(1)):
                shingles, ends = shingle_hashes(*word_hashes(data, bounds), SHINGLE_WORDS)
                sets = [np.unique(shingles[x:y]).tobytes() for x, y in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.array(sets, pa.binary())], ["id", "shingles"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(collect, f"id {texts.schema['id'].dataType.simpleString()}, shingles binary")


def surviving(values: np.ndarray, i: int, others: np.ndarray, possible: list[int]) -> np.ndarray:
    """Those of ``others`` whose pair with text ``i`` may still reach the threshold. ``possible`` has the
    fewest matches that a pair needs after each step."""
    matches = np.zeros(len(others), np.int64)
    for step, least in enumerate(possible):
        part = slice(step * STEP, (step + 1) * STEP)
        matches += (values[others, part] == values[i, part]).sum(axis=1)
        kept = matches >= least
        others, matches = others[kept], matches[kept]
        if not len(others):
            break
    return others


def to_compare(block: np.ndarray, i: int) -> np.ndarray:
    """The texts after ``i`` that it meets here: those of the other block, or all if there is only one."""
    return np.arange(i + 1, len(block)) if block[0] == block[-1] else i + 1 + np.flatnonzero(block[i + 1:] != block[i])


def connect(group: np.ndarray, i: int, near: np.ndarray) -> list[tuple[int, int]]:
    """Put ``i`` and the texts ``near`` it into one group; the links that this took."""
    groups, first = np.unique(group[near], return_index=True)
    links = [(i, j) for j in near[first[groups != group[i]]]]
    group[np.isin(group, groups)] = group[i]
    return links


def candidate_pairs(values: np.ndarray, block: np.ndarray, possible: list[int]) -> list[tuple[int, int]]:
    """Pairs that connect all texts whose pairs survive the comparison."""
    group, links = np.arange(len(values)), []
    for i in range(len(values) - 1):
        others = to_compare(block, i)
        links += connect(group, i, surviving(values, i, others[group[others] != group[i]], possible))
    return links


def verified_pairs(values: np.ndarray, sets: list[np.ndarray], block: np.ndarray,
                   possible: list[int]) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Pairs that connect the texts whose similarity reaches the threshold, and how many such
    partners each text has."""
    sizes, group = np.array([len(one) for one in sets]), np.arange(len(sets))
    different, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes, own = np.split(codes, np.cumsum(sizes)[:-1]), np.zeros(len(different), bool)
    links, partners = [], np.zeros(len(sets), np.int64)
    for i in range(len(sets) - 1):
        others = surviving(values, i, to_compare(block, i), possible)
        if not len(others):
            continue
        own[codes[i]] = True
        shared = np.add.reduceat(own[np.concatenate([codes[j] for j in others])].astype(np.int64),
                                 np.cumsum(sizes[others]) - sizes[others])
        own[codes[i]] = False
        near = others[shared / (sizes[i] + sizes[others] - shared) >= THRESHOLD]
        partners[i] += len(near)
        partners[near] += 1
        links += connect(group, i, near)
    return links, partners


def in_blocks(members: DataFrame, place: str) -> DataFrame:
    """``members`` of places (with ``n`` and ``place_bytes`` of each), cut into blocks. A row goes to every pair
    of blocks ``x``, ``y`` that has its own ``block``."""
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("place_bytes") / BLOCK_BYTES)).cast("int")
    return (members.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id", place), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("id", place, "block", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y")))


def compare_places(rows: DataFrame, place: str, compare: Callable[[pd.DataFrame], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """Apply ``compare`` to the texts of every pair of blocks that has two to compare."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            places = frame[[place, "x", "y"]].to_numpy()
            cuts = [0, *(1 + np.flatnonzero((places[1:] != places[:-1]).any(axis=1)))]
            for start, end in zip(cuts, cuts[1:]):
                yield from several(frame.iloc[start:end])
            rest = frame.iloc[cuts[-1]:]
        if rest is not None:
            yield from several(rest)

    def several(texts: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if len(texts) > 1 and (texts.x.iloc[0] == texts.y.iloc[0] or texts.block.iloc[0] != texts.block.iloc[-1]):
            yield from compare(texts)

    order = [place, "x", "y", "block"]
    return rows.repartition(*order[:3]).sortWithinPartitions(*order).mapInPandas(run, schema)


def candidate_links(signed: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ids that connect all texts with a common band whose signatures are alike."""
    banded = signed.select("id", F.posexplode("bands").alias("band", "key"))
    buckets = (banded.groupBy("band", "key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("members"))
               .where("n > 1"))
    # Near copies meet in many bands with the same members; the first of these buckets is enough.
    chosen = (buckets.groupBy("n", "members").agg(F.min(F.struct("band", "key")).alias("b"))
              .select("b.band", "b.key", F.xxhash64("b.band", "b.key").alias("bucket"), "n", F.lit(0).alias("place_bytes")))
    members = stored(banded.join(stored(chosen, "jaccard-buckets"), ["band", "key"]).select("id", "bucket", "n", "place_bytes"), "jaccard-members")
    possible, kind = match_bounds(THRESHOLD, TOLERANCE), signed.schema["id"].dataType.simpleString()

    def compare(texts: pd.DataFrame) -> Iterator[pd.DataFrame]:
        values = np.frombuffer(b"".join(texts.signature), np.uint32).reshape(-1, HASHES)
        links, ids = candidate_pairs(values, texts.block.to_numpy(), possible), texts.id.to_numpy()
        if links:
            yield pd.DataFrame({"a": [ids[i] for i, _ in links], "b": [ids[j] for _, j in links]})

    return compare_places(in_blocks(members, "bucket").join(signed.select("id", "signature"), "id"), "bucket", compare, f"a {kind}, b {kind}")


def verified_links(signed: DataFrame, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Pairs ``a``, ``b`` of ids that reach the threshold, as many as it takes to connect each
    group; and rows without ``b`` that add ``n`` to the partners of ``a``."""
    groups = components(candidate_links(signed)).withColumnRenamed("class_id", "candidates")
    members = groups.join(signed.select("id", "n_bytes"), "id")
    sizes = members.groupBy("candidates").agg(F.count("*").alias("n"), F.sum("n_bytes").alias("place_bytes"))
    members = stored(members.join(sizes, "candidates"), "jaccard-candidates")
    met = docs.join(members.select(F.col("id").alias(id_column)), id_column, "left_semi").dropDuplicates([id_column])
    possible, kind = match_bounds(THRESHOLD, TOLERANCE), signed.schema["id"].dataType.simpleString()

    def compare(texts: pd.DataFrame) -> Iterator[pd.DataFrame]:
        values = np.frombuffer(b"".join(texts.signature), np.uint32).reshape(-1, HASHES)
        sets = [np.frombuffer(one, np.uint64) for one in texts.shingles]
        links, partners = verified_pairs(values, sets, texts.block.to_numpy(), possible)
        ids, linked = texts.id.to_numpy(), np.flatnonzero(partners)
        if len(linked):
            yield pd.DataFrame({"a": [ids[i] for i, _ in links], "b": [ids[j] for _, j in links], "n": 0})
            yield pd.DataFrame({"a": ids[linked], "b": None, "n": partners[linked]})

    placed = (in_blocks(members, "candidates").join(signed.select("id", "signature"), "id")
              .join(shingle_sets(met, id_column, text_column), "id"))
    return compare_places(placed, "candidates", compare, f"a {kind}, b {kind}, n long")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``class_id``, the smallest id that links lead to from it. Each round
    points every node's larger neighbours, then its smaller ones, at its smallest, so long
    chains shorten by halves; it ends when no edge changes."""
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    edges, before = stored(edges, "components"), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        joined = edges.join(least, "u")
        edges = (joined.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
                 .unionByName(joined.select("u", F.col("m").alias("v"))).distinct())
        edges = stored(edges, "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("u").alias("id"), F.col("v").alias("class_id"))
            .unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("class_id"))).distinct())


def similar_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id_column``, ``class_id`` (the smallest id among the texts
    it is linked to, directly or through others; its own if none), ``n_copies`` (documents
    with exactly its text) and ``n_links`` (other texts that are similar to its text).

    Ids must be unique, but for rows that repeat each other. Null texts count as empty; texts without
    words only equal each other. An empty table gives no rows.
    """
    signed = stored(signatures(docs, id_column, text_column), "jaccard-signatures")
    copies = signed.groupBy("copy_key").agg(F.min("id").alias("first_id"), F.count("*").alias("n_copies"))
    copies = stored(copies, "jaccard-copies")
    distinct = (signed.where("signature is not null").join(copies.select(F.col("first_id").alias("id")), "id", "left_semi")
                .dropDuplicates(["id"]))
    links = stored(verified_links(distinct, docs, id_column, text_column), "jaccard-links")
    degree = links.where("b is null").groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("n_links"))
    classes = components(links.where("b is not null")).withColumnRenamed("id", "first_id")
    by_text = copies.join(classes, "first_id", "left").join(degree, "first_id", "left")
    return (signed.select("id", "copy_key").join(by_text, "copy_key")
            .select(F.col("id").alias(id_column), F.coalesce("class_id", "first_id").alias("class_id"), "n_copies",
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))
