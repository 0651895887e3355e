"""DuckDB SQL fragments shared by the SQL statements of the jobs' results.

Each statement says, over the same Parquet tables registered as
views under their names, what the job returns; the tests compare the two.
"""

from __future__ import annotations

# JSON value kinds DuckDB reports for numbers.
_INTEGER_KINDS = "('BIGINT', 'UBIGINT')"
_NUMBER_KINDS = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"


def json_field_sql(doc: str, name: str, kind: str) -> str:
    """Extract a field the way a permissive JSON reader with a fixed schema does:
    wrongly typed values give null, integers are read as doubles."""
    path = f"'$.{name}'"
    t = f"json_type({doc}, {path})"
    if kind == "string":
        return f"CASE WHEN {t} <> 'NULL' THEN json_extract_string({doc}, {path}) END AS {name}"
    if kind == "double":
        return f"CASE WHEN {t} IN {_NUMBER_KINDS} THEN CAST(json_extract({doc}, {path}) AS DOUBLE) END AS {name}"
    if kind == "bigint":
        return f"CASE WHEN {t} IN {_INTEGER_KINDS} THEN TRY_CAST(json_extract({doc}, {path}) AS BIGINT) END AS {name}"
    if kind == "boolean":
        return f"CASE WHEN {t} = 'BOOLEAN' THEN CAST(json_extract({doc}, {path}) AS BOOLEAN) END AS {name}"
    raise ValueError(kind)


def json_object_sql(text: str) -> str:
    """The text as JSON when it is a JSON object, else null."""
    return f"CASE WHEN json_valid({text}) AND json_type({text}) = 'OBJECT' THEN CAST({text} AS JSON) END"


TRADE_FIELDS = [("symbol", "string"), ("price", "double"), ("quantity", "double"),
                ("trade_time", "bigint"), ("buyer_maker", "boolean"), ("trade_id", "bigint")]
CAPTURED_FIELDS = TRADE_FIELDS + [("capture_time", "bigint")]


def decoded_sql(table: str, payload: str, keep: list[str], fields=TRADE_FIELDS) -> str:
    """Decode a binary UTF-8 JSON payload column of ``table`` into typed fields."""
    cols = ", ".join(json_field_sql("j", n, k) for n, k in fields)
    kept = "".join(f"{c}, " for c in keep)
    return (f"SELECT {kept}{cols} FROM (SELECT *, {json_object_sql('t')} AS j "
            f"FROM (SELECT *, decode({payload}) AS t FROM {table}))")


def order_key_sql() -> str:
    """(trade_time, trade_id) packed into one number, null ids first."""
    return ("(CAST(trade_time AS HUGEINT) * CAST('100000000000000000000' AS HUGEINT) "
            "+ coalesce(CAST(trade_id AS HUGEINT) + CAST('9223372036854775809' AS HUGEINT), 0))")


def bars_sql(source: str, width_ms: int) -> str:
    """OHLCV and VWAP bars over ``source`` (symbol, price, quantity, trade_time, trade_id)."""
    key = order_key_sql()
    return f"""
SELECT symbol,
       make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + {width_ms}) * 1000) AS window_end,
       arg_min(price, {key}) FILTER (WHERE price IS NOT NULL) AS open,
       max(price) AS high,
       min(price) AS low,
       arg_max(price, {key}) FILTER (WHERE price IS NOT NULL) AS close,
       sum(quantity) AS volume,
       count(*) AS trade_count,
       CASE WHEN sum(quantity) <> 0 THEN sum(price * quantity) / sum(quantity) END AS vwap,
       avg(price) AS avg_price
FROM (SELECT *, trade_time - (((trade_time % {width_ms}) + {width_ms}) % {width_ms}) AS ws
      FROM ({source}) WHERE trade_time IS NOT NULL)
GROUP BY symbol, ws"""


def half_up_sql(x: str, places: int, precision: int) -> str:
    """floor(x * 10^d + 0.5) / 10^d as decimal(precision, d)."""
    unit = "0." + "0" * (places - 1) + "1"
    return (f"CAST(CAST(floor({x} * {10 ** places}.0 + 0.5) AS DECIMAL(38,0)) * CAST({unit} AS DECIMAL({places + 1},{places})) "
            f"AS DECIMAL({precision},{places}))")


def serving_items_sql(bars: str) -> str:
    """Bars as serving items: ISO text bounds and fixed-point measures."""
    def p(c: str) -> str:
        return f"{half_up_sql(c, 2, 18)} AS {c}"

    return f"""
SELECT symbol,
       strftime(window_start, '%Y-%m-%dT%H:%M:%SZ') AS window_start,
       strftime(window_end, '%Y-%m-%dT%H:%M:%SZ') AS window_end,
       {p('open')}, {p('high')}, {p('low')}, {p('close')},
       {half_up_sql('volume', 6, 24)} AS volume,
       trade_count, {p('vwap')}, {p('avg_price')}
FROM ({bars})"""


def iso_ms_sql(text: str) -> str:
    """Epoch ms of ISO-8601 text with Z or an offset; other text gives null."""
    pattern = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})"
    return (f"CASE WHEN regexp_full_match({text}, '{pattern}') "
            f"THEN epoch_us(TRY_CAST({text} AS TIMESTAMPTZ)) // 1000 END")


def decimal_text_sql(text: str) -> str:
    """Decimal number text as double; other text gives null."""
    pattern = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS DOUBLE) END"


def exact_quantile_sql(source: str, value: str, by: list[str], probs: list[tuple[float, str]]) -> str:
    """ceil(p * n)-th smallest non-null value per group."""
    part = f"PARTITION BY {', '.join(by)}" if by else ""
    picks = ", ".join(f"max(CASE WHEN rn = CAST(ceil(CAST({p} AS DECIMAL(6,4)) * n) AS BIGINT) THEN {value} END) AS {name}"
                      for p, name in probs)
    group = f"GROUP BY {', '.join(by)}" if by else ""
    sel_by = "".join(f"{b}, " for b in by)
    return f"""
SELECT {sel_by}{picks}
FROM (SELECT *, row_number() OVER ({part} ORDER BY {value}) AS rn, count(*) OVER ({part}) AS n
      FROM ({source}) WHERE {value} IS NOT NULL)
{group}"""
