"""Compare a Spark job with expected-result SQL run in DuckDB over the same folder."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "artist_catalog", "playlist_pages", "survey_responses", "car_lines", "sleep_records",
    "grain_images", "artist_snapshot",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits}e}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def compare(spark_df, sql: str, data_dir: str, digits: int = 6) -> None:
    """Assert the job and the SQL give the same columns and the same rows."""
    want_cols, want = duckdb_rows(sql, data_dir)
    got_cols = spark_df.columns
    assert got_cols == want_cols, f"columns differ: {got_cols} vs {want_cols}"
    got = [tuple(_norm(x, digits) for x in r) for r in spark_df.collect()]
    want = [tuple(_norm(x, digits) for x in r) for r in want]
    cg, cw = Counter(got), Counter(want)
    if cg != cw:
        only_got = list((cg - cw).elements())[:5]
        only_want = list((cw - cg).elements())[:5]
        raise AssertionError(
            f"rows differ: {len(got)} vs {len(want)}; only in job: {only_got}; only in SQL: {only_want}")
