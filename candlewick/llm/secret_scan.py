"""Scan texts for secrets once per content and rule version.

A ledger in shared storage holds, for each scanned blob (a text named by its SHA-256) and
rule version, the secrets found. A scan reads only blobs that the ledger lacks for the
current rules, appends its findings and joins them back to every path with that content,
historical versions included.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from candlewick.llm.tables import with_fields

#: Kind, pattern, group whose length counts and its least length, in the order of reports.
RULES = (
    ("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
    ("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----", 0, 1),
    ("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
    ("jwt", r"\beyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
)
VERSION = "2"
FINDINGS = "array<struct<start:int,end:int,kind:string>>"


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every secret, by start, then kind as listed. Per kind, matches
    are leftmost and do not overlap; those too short to be a secret are dropped."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(RULES):
        if kind == "hex":  # only runs that are long enough; the same matches, found sooner
            pattern = rf"(?<![0-9a-f])[0-9a-f]{{{least},}}"
        for match in re.finditer(pattern, text):
            if match.end(group) - match.start(group) >= least:
                found.append((match.start(), order, match.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def scan_blobs(blobs: DataFrame) -> DataFrame:
    """``blob`` and its ``findings`` for rows of ``blob`` and ``text``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("start", "end", "kind"), one)) for one in find_secrets(text.as_py())]
                     for text in batch.column(1)]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["blob", "findings"])
    return blobs.select("blob", "text").mapInArrow(scan, f"blob string, findings {FINDINGS}")


def read_ledger(docs: DataFrame, ledger: str) -> DataFrame:
    """All findings of the ledger; no rows if nothing was scanned yet."""
    spark = docs.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger)
    schema = f"blob string, findings {FINDINGS}, rules string"
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(ledger)


def scan_versions(docs: DataFrame, ledger: str, text_column: str = "text", version: str = VERSION) -> DataFrame:
    """Every row of ``docs`` (one version of a file each) with its ``blob`` name and
    ``findings``: spans in code points, the end exclusive.

    Null texts count as empty. Blobs new to ``ledger`` under ``version`` are scanned once,
    however many rows hold them, and recorded there. A run that fails before the end of its
    write leaves the ledger as it was. Input columns named like an output are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.sha2(text, 256).alias("blob"))
    known = read_ledger(docs, ledger).where(F.col("rules") == version).select("blob")
    texts = docs.select(F.sha2(text, 256).alias("blob"), text.alias("text")).join(known, "blob", "left_anti")
    (scan_blobs(texts.dropDuplicates(["blob"])).withColumn("rules", F.lit(version))
     .write.mode("append").parquet(ledger))
    # A retried append may record a blob twice.
    found = read_ledger(docs, ledger).where((F.col("rules") == version) & (F.size("findings") > 0)).dropDuplicates(["blob"])
    joined = rows.join(found.select(F.col("blob").alias("name"), "findings"), F.col("blob") == F.col("name"), "left")
    return joined.select(*with_fields("row", rows, {
        "blob": F.col("blob"), "findings": F.coalesce("findings", F.array().cast(FINDINGS))}))


def spans_text(findings: Column) -> Column:
    """Findings as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def redacted(text: Column, findings: Column) -> Column:
    """``text`` with every character that a finding covers left out and one ``[secret]`` in
    place of each run of overlapping findings."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(done: Column, f: Column) -> Column:
        kept = F.when(f["start"] >= done["at"], F.concat(
            done["text"], F.substring(text, done["at"] + 1, f["start"] - done["at"]), F.lit("[secret]"))).otherwise(done["text"])
        return F.struct(kept.alias("text"), F.greatest(done["at"], f["end"]).alias("at"))

    whole = F.aggregate(findings, start, step, lambda done: F.concat(done["text"], F.substring(
        text, done["at"] + 1, F.char_length(text))))
    return F.when(F.size(findings) > 0, whole).otherwise(text)
