"""Test helpers: run DuckDB SQL over a table folder and compare results as multisets."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from gridshare.plans.statements import SQL_DIR, statement

TABLES = ("pbp", "charts", "plays", "games", "game_links", "schedule", "teams", "feed_pages")


def duckdb_query(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def oracle(root: str, name: str) -> pd.DataFrame:
    return duckdb_query(root, statement(name))


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if pd.isna(value) if not isinstance(value, (list, dict, tuple)) else False:
        return None
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False)]


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v)))
                 for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None,
                     rel: float = 1e-9) -> None:
    columns = columns or list(expected.columns)
    assert list(actual.columns) == columns, f"columns {list(actual.columns)} != {columns}"
    a = sorted(rows_of(actual, columns), key=_key)
    e = sorted(rows_of(expected, columns), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for col, va, ve in zip(columns, ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None or va is ve, (col, ra, re_)
                if va is not None:
                    assert math.isclose(va, ve, rel_tol=rel, abs_tol=1e-12), (col, ra, re_)
            else:
                assert va == ve, (col, ra, re_)


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()
