"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime
import decimal

import duckdb

from strata.sources.tables import TABLE_NAMES, table_path


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = [tuple(_norm(x) for x in r) for r in rel.fetchall()]
    con.close()
    return cols, rows


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same_rows(df, sql: str, root: str) -> None:
    cols, expected = duckdb_rows(sql, root)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df)
    got.sort(key=sort_key)
    expected.sort(key=sort_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
