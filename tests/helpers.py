"""Helpers shared by the tests: DuckDB views over a folder and row comparison."""

from __future__ import annotations

import duckdb


def duck(folder: str, tables) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the named tables of a folder as views."""
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame as sorted tuples (None sorts first)."""
    return sorted((tuple(r) for r in df.collect()), key=_key)


def sorted_rows(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=_key)


def _key(row):
    return tuple((v is not None, v if v is not None else 0) for v in row)
