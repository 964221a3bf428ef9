"""Comparison of Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

from geoharmony.sources.tables import INPUT_TABLES, table_path


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table of ``data_dir``."""
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def normalise(value, digits: int = 6):
    """Hashable, rounding-tolerant form of one cell."""
    if value is None:
        return None
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return value
        return round(value, digits) + 0.0
    if isinstance(value, int):
        return float(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v, digits)) for k, v in value.items()))
    return value


def rows_of_spark(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(normalise(r[c]) for c in cols) for r in df.collect())


def rows_of_sql(con: duckdb.DuckDBPyConnection, sql: str, cols: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in cols if c not in names]
    if missing:
        raise AssertionError(f"SQL result lacks columns {missing}")
    idx = [names.index(c) for c in cols]
    return Counter(tuple(normalise(r[i]) for i in idx) for r in rel.fetchall())


def compare(df, con: duckdb.DuckDBPyConnection, sql: str, columns: list[str] | None = None) -> None:
    """Assert the Spark result and the SQL result hold the same rows (as multisets)."""
    cols, got = rows_of_spark(df if columns is None else df.select(*columns))
    want = rows_of_sql(con, sql, cols)
    if got != want:
        extra = list((got - want).elements())[:5]
        lacking = list((want - got).elements())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; columns {cols}\n"
            f"unexpected: {extra}\nmissing: {lacking}"
        )
