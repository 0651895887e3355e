"""Every job with a SQL statement of its result returns what the SQL states, on the small tables and
on the odd tables (nulls, repeated rows and repeated keys)."""

import pytest

from compare import diff, duckdb_rows
from jobs import BAR_JOBS, TIED_COLUMNS, WITH_SQL


def _check(spark, tables_dir, name, ties_possible=False):
    fn, sql = WITH_SQL[name]
    df = fn(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, sql)
    assert list(df.columns) == list(cols)
    got = [tuple(r) for r in df.collect()]
    if ties_possible and name in BAR_JOBS:
        keep = [i for i, c in enumerate(cols) if c not in TIED_COLUMNS]
        idx = {c: i for i, c in enumerate(cols)}
        for r in got:
            lo, hi = r[idx["low"]], r[idx["high"]]
            for c in TIED_COLUMNS:
                if None not in (r[idx[c]], lo, hi):
                    assert lo <= r[idx[c]] <= hi
        got = [tuple(r[i] for i in keep) for r in got]
        expected = [tuple(r[i] for i in keep) for r in expected]
    extra, missing = diff(got, expected)
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])


@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_smallest_scale(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.001", name)


@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_odd_tables(spark, data_root, name):
    _check(spark, f"{data_root}/odd", name, ties_possible=True)
