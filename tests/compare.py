"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["bookings", "reviews", "source_files", "manifest_history", "score_requests", "request_scores",
          "holdout_predictions", "comment_embeddings", "comment_clusters"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return 0.0 if abs(v) < 1e-9 else float(f"{v:.8g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df) -> list:
    return normalise([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list:
    return normalise(con.execute(sql).fetchall())


def diff(a: list, b: list, limit: int = 3) -> str:
    sa, sb = set(a), set(b)
    return f"only spark: {sorted(sa - sb, key=repr)[:limit]}\nonly sql: {sorted(sb - sa, key=repr)[:limit]}"
