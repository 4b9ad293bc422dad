"""Joining rows to totals of their keys, where a few keys may have most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with at least one in so many of all rows are broadcast; there can't be more of them.
FREQUENT = 1 << 18


def join_totals(rows: DataFrame, totals: DataFrame, key: str, n_rows: str, frequent: int = FREQUENT) -> DataFrame:
    """``rows`` joined to ``totals``, a table with one row for each ``key`` and its number of rows.

    Only the rows of rare keys are shuffled, so no task gets more than its share. ``totals``
    should be a stored table, since it is read more than once.
    """
    least, total = totals.agg(F.min(n_rows), F.sum(n_rows)).first()
    is_frequent = F.col(n_rows) * frequent >= F.lit(total or 0)
    common = rows.join(F.broadcast(totals.where(is_frequent)), key)
    if total is None or least * frequent >= total:
        return common
    rare = rows.join(F.broadcast(totals.where(is_frequent).select(key)), key, "left_anti")
    return common.unionByName(rare.join(totals.where(~is_frequent), key))
