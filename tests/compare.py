"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["products", "feed_messages", "captured_trades", "kafka_trades", "kinesis_records", "bar_items"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    return x == y


def diff(spark_rows: list[tuple], duck_rows: list[tuple], digits: int = 9,
         rel: float = 2e-8) -> tuple[Counter, Counter]:
    """Rows only in Spark and rows only in DuckDB.

    Floats are compared with a relative tolerance: double sums depend on the
    order in which partial sums are combined, which differs between engines.
    """
    a = Counter(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in duck_rows)
    only_a, only_b = a - b, b - a
    for ra in list(only_a.elements()):
        for rb in only_b:
            if only_b[rb] > 0 and len(ra) == len(rb) and all(_close(x, y, rel) for x, y in zip(ra, rb)):
                only_a[ra] -= 1
                only_b[rb] -= 1
                break
    return +only_a, +only_b
