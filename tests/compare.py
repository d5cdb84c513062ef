"""Helpers that run reference SQL in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "corp_registry", "fx_payments", "fx_receipts", "customs_lines", "rebate_rates", "acct_ledger", "guarantees",
    "party_relations", "adverse_records", "news_items", "job_posts", "fin_reports", "ip_rights", "public_notices", "park_members",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if isinstance(value, np.ndarray):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if value is pd.NaT:
        return None
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return value.item()
        except (ValueError, AttributeError):
            return value
    return value


def _rows(frame: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in row) for row in frame.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, _sort_text(v)) for v in r))


def _sort_text(value) -> str:
    """Sort text of a value; dates and midnight timestamps sort alike."""
    if hasattr(value, "isoformat"):
        return str(pd.Timestamp(value).floor("s"))
    return str(value)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a).floor("s") == pd.Timestamp(b).floor("s")
    return a == b


def diff_frames(spark_frame: pd.DataFrame, sql_frame: pd.DataFrame, limit: int = 5) -> list[str]:
    """Differences between two results, ignoring row order; empty when equal."""
    problems = []
    if list(spark_frame.columns) != list(sql_frame.columns):
        return [f"columns differ: {list(spark_frame.columns)} vs {list(sql_frame.columns)}"]
    if len(spark_frame) != len(sql_frame):
        problems.append(f"row counts differ: {len(spark_frame)} vs {len(sql_frame)}")
    left, right = _rows(spark_frame), _rows(sql_frame)
    for a, b in zip(left, right):
        if len(problems) >= limit:
            break
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"row differs: {a} vs {b}")
    return problems
