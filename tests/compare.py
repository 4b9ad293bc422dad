"""Comparison of a Spark result with DuckDB SQL over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "feed_messages", "landed_captures", "channel_snapshots", "game_exports",
    "report_history", "report_game_stats", "search_terms",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows, as messages (empty: equal)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    a = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    b = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    only_spark = list((a - b).elements())
    only_sql = list((b - a).elements())
    if only_spark or only_sql:
        problems.append(f"{len(s_rows)} vs {len(d_rows)} rows; {len(only_spark)} only in Spark, {len(only_sql)} only in SQL")
        for r in sorted(only_spark, key=repr)[:limit]:
            problems.append(f"  spark: {r}")
        for r in sorted(only_sql, key=repr)[:limit]:
            problems.append(f"  sql:   {r}")
    return problems
