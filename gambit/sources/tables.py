"""Readers for the stored tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FEED_MESSAGES = "feed_messages"
LANDED_CAPTURES = "landed_captures"
CHANNEL_SNAPSHOTS = "channel_snapshots"
GAME_EXPORTS = "game_exports"
REPORT_HISTORY = "report_history"
REPORT_GAME_STATS = "report_game_stats"
SEARCH_TERMS = "search_terms"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_stored(spark: SparkSession, path: str, schema: str | StructType, base: str | None = None) -> DataFrame:
    """A table that a job has written; empty if it hasn't had anything to write yet.

    ``path`` may be a pattern of partitions of the table at ``base``; only these are listed then.
    """
    try:
        return spark.read.schema(schema).options(**({"basePath": base} if base else {})).parquet(path)
    except AnalysisException:
        fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
        # A filter that never holds lets the optimizer drop all work on the empty table.
        return spark.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in fields)).where(F.lit(False))


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    """Whether ``name`` is stored under ``folder`` (a missing game tab is allowed)."""
    try:
        spark.read.parquet(table_path(folder, name)).schema
    except AnalysisException:
        return False
    return True
