"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["games", "team_game_stats", "odds", "market_odds", "team_directory",
          "schedules", "team_summaries"]


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).isoformat() if not pd.isna(v) else None
    if isinstance(v, bool):
        return int(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (x is None, "" if x is None else repr(round(x, 6)) if isinstance(x, float) else str(x))
        for x in row
    )


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(actual.columns, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (i, c, x, y, ra, re_)
                if x is not None:
                    assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), (i, c, x, y, ra, re_)
            else:
                assert x == y, (i, c, x, y, ra, re_)
