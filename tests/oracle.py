"""Compare a Spark job with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["train_offers", "test_offers", "submission_template", "offer_scores", "holiday_calendar"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def normalise(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in r) for r in rows)


def compare(df, sql: str, data_dir: str, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the DuckDB rows (empty when equal)."""
    names, expected = duckdb_rows(sql, data_dir)
    problems = []
    if [n.lower() for n in names] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: spark {df.columns} duckdb {names}")
        return problems
    got = as_bag([tuple(r) for r in df.collect()])
    want = as_bag(expected)
    if got != want:
        extra = list((got - want).items())[:limit]
        missing = list((want - got).items())[:limit]
        problems.append(f"rows differ: {sum((got - want).values())} extra, {sum((want - got).values())} missing; "
                        f"extra {extra}; missing {missing}")
    return problems
