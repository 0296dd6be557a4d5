"""Reference SQL of the queries whose results SQL can state exactly.

Each ``sql/<query>.sql`` file is a DuckDB query over the raw tables registered
as views under their own names; the tests compare it with the Spark job.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def all_sql() -> dict[str, str]:
    return {n: sql(n) for n in names()}
