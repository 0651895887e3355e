"""A Merkle tree over a dataset that stores few of its levels.

Each row is a leaf. The leaves of a group, by id, form a tree in which every node is the digest of
up to ``ARITY`` nodes below it, and the tops of the groups, by name, form the tree of the dataset.
Only every second level is stored. For a proof, the stored nodes below each stored node give back
the level between them: its siblings are read off and the level is forgotten again.

All digests are SHA-256, as lower-case hex text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from candlewick.llm.tables import numbered, stored

ARITY = 8
#: One level in so many is stored.
STEP = 2
BLOCK = ARITY ** STEP
PROOF = "array<struct<place:int,siblings:array<string>>>"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(columns: Sequence[str]) -> Column:
    """The leaf of a row: each value as its length in bytes, a colon and its text; a null as ``-``."""
    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(F.concat(*map(field, columns)))


def parents(nodes: Column) -> Column:
    """The digests of every ``ARITY`` nodes of a list, the last of which may be fewer."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / ARITY).cast("int"))
    return F.transform(runs, lambda i: digest(F.array_join(F.slice(nodes, i * ARITY + 1, ARITY), "")))


def with_levels(blocks: DataFrame) -> DataFrame:
    """``blocks`` with columns ``level_0`` (their stored ``nodes``) to ``level_<STEP>``. A level of a single
    node is the top of its tree, which stays as it is."""
    blocks = blocks.withColumn("level_0", F.col("nodes"))
    for i in range(STEP):
        blocks = blocks.withColumn(f"level_{i + 1}", F.when(F.col("n") > ARITY ** i, parents(F.col(f"level_{i}"))).otherwise(F.col(f"level_{i}")))
    return blocks


def in_blocks(nodes: DataFrame, *more: str) -> DataFrame:
    """Stored nodes by the next stored node above them: ``tree``, ``block``, ``n`` (nodes of the tree's
    level), ``members`` (with ``more`` columns) and their digests ``nodes``."""
    members = F.array_sort(F.collect_list(F.struct("position", "digest", *more)))
    return (nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block")).agg(F.first("n").alias("n"), members.alias("members"))
            .withColumn("nodes", F.col("members.digest")))


def write_tree(nodes: DataFrame, path: str) -> int:
    """Store the levels above ``nodes`` (``tree``, ``position``, ``n`` and ``digest``) under ``path``, whose
    level 0 they are, and return how many were stored. Finished trees end with one node."""
    level, spark = 0, nodes.sparkSession
    while not nodes.where("n > 1").isEmpty():
        above = with_levels(in_blocks(nodes.where("n > 1"))).select(
            "tree", F.col("block").alias("position"), F.ceil(F.col("n") / BLOCK).alias("n"), F.col(f"level_{STEP}")[0].alias("digest"))
        level += 1
        above.write.parquet(f"{path}/level={level}")
        nodes = spark.read.schema(above.schema).parquet(f"{path}/level={level}")
    return level


def write_manifest(docs: DataFrame, path: str, columns: Sequence[str], group_column: str = "lang", id_column: str = "doc_id") -> None:
    """Write the manifest of ``docs`` to the new folder ``path``.

    A leaf covers the given ``columns``. Null groups come first and count as one group; rows that
    share an id are ordered by their leaf. An empty table has a manifest without a root.
    """
    spark = docs.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit("")).alias("tree")
    leaves = stored(docs.select(tree, F.col(id_column).alias("id"), row_digest(columns).alias("digest")), "leaves")
    numbered(leaves, ["tree"], ["id", "digest"], "ordered-leaves").withColumnRenamed("group_rows", "n").write.parquet(f"{path}/groups/level=0")
    write_tree(spark.read.parquet(f"{path}/groups/level=0"), f"{path}/groups")
    tops = tree_nodes(spark, f"{path}/groups").where("n = 1").select("tree", "digest").withColumnRenamed("tree", "group")
    numbered(tops.withColumn("tree", F.lit("")), ["tree"], ["group"], "group-tops").withColumnRenamed("group_rows", "n").write.parquet(f"{path}/dataset/level=0")
    write_tree(spark.read.parquet(f"{path}/dataset/level=0"), f"{path}/dataset")


def tree_nodes(spark: SparkSession, path: str) -> DataFrame:
    """All stored levels of a tree."""
    return spark.read.option("mergeSchema", True).parquet(path)


def siblings_of(place: Column) -> Column:
    """The steps of a proof from a node at ``place`` of its block up to the next stored level."""
    steps = []
    for i in range(STEP):
        at = F.floor(place / ARITY ** i).cast("int")
        run = F.slice(F.col(f"level_{i}"), at - at % ARITY + 1, ARITY)
        others = F.concat(F.slice(run, F.lit(1), at % ARITY), F.slice(run, at % ARITY + 2, ARITY))
        step = F.array(F.struct((at % ARITY).alias("place"), others.alias("siblings")))
        steps.append(F.when(F.col("n") > ARITY ** i, step).otherwise(F.array().cast(PROOF)))
    return F.concat(*steps)


def climb(spark: SparkSession, path: str, entries: DataFrame, above: DataFrame, *more: str) -> DataFrame:
    """``entries`` (level 0 of the tree at ``path``, with ``more`` columns) with the ``proof`` of each, up to its
    tree's top and on from there by ``above`` (``tree`` and ``proof`` of the top)."""
    levels = [entries]
    while True:
        try:
            levels.append(spark.read.parquet(f"{path}/level={len(levels)}"))
        except AnalysisException:
            break
    known = None
    for level, nodes in reversed(list(enumerate(levels))):
        more_here = more if level == 0 else ()
        top = nodes.where("n = 1").join(above, "tree").select("tree", "position", "digest", "proof", *more_here)
        if known is not None:
            blocks = with_levels(in_blocks(nodes.where("n > 1"), *more_here))
            upper = known.select("tree", F.col("position").alias("block"), F.col("proof").alias("upper"))
            members = blocks.join(upper, ["tree", "block"]).select("*", F.posexplode("members").alias("at", "member"))
            top = top.unionByName(members.select(
                "tree", "member.position", "member.digest", F.concat(siblings_of(F.col("at")), "upper").alias("proof"),
                *[F.col("member")[name].alias(name) for name in more_here]))
        known = top
    return known


def proofs(spark: SparkSession, path: str, present: DataFrame | None = None) -> DataFrame:
    """``id``, ``digest`` (its leaf), ``subroot`` (the top of its group), ``root`` and the ``proof`` of every row: for
    each level from the leaf to the root, the other nodes of its run and its own ``place`` among them.
    ``present`` may add columns by ``id``."""
    dataset = spark.read.parquet(f"{path}/dataset/level=0")
    no_steps = F.array().cast(PROOF)
    top = tree_nodes(spark, f"{path}/dataset").where("n = 1").select("digest").first()
    tops = climb(spark, f"{path}/dataset", dataset, spark.createDataFrame([("",)], "tree string").withColumn("proof", no_steps), "group")
    above = tops.select(F.col("group").alias("tree"), "proof")
    entries, more = spark.read.parquet(f"{path}/groups/level=0"), ["id"]
    if present is not None:
        entries, more = entries.join(present, "id", "left"), ["id", *(name for name in present.columns if name != "id")]
    subroots = dataset.select(F.col("group").alias("tree"), F.col("digest").alias("subroot"))
    return (climb(spark, f"{path}/groups", entries, above, *more).join(subroots, "tree")
            .select(*more, "digest", "subroot", F.lit(top.digest if top else None).cast("string").alias("root"), "proof"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the siblings of a ``proof`` lead to."""
    def up(node: Column, step: Column) -> Column:
        before, after = F.slice(step["siblings"], F.lit(1), step["place"]), F.slice(step["siblings"], step["place"] + 1, ARITY)
        return digest(F.concat(F.array_join(before, ""), node, F.array_join(after, "")))

    return F.aggregate(proof, leaf, up)


def check_rows(docs: DataFrame, path: str, columns: Sequence[str], id_column: str = "doc_id") -> DataFrame:
    """Check rows against the manifest at ``path``, by unique ids.

    Returns, for each row of the manifest, what ``proofs`` does, ``folded_root`` (the root that its present
    values lead to; null if it is gone) and ``verified`` (whether that is the root).
    """
    now = docs.select(F.col(id_column).alias("id"), row_digest(columns).alias("now"))
    checked = proofs(docs.sparkSession, path, now).withColumn("folded_root", folded(F.col("now"), F.col("proof")))
    return checked.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("now")
