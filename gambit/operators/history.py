"""The history across sources: stored report rows followed by attributed feed rows,
and statistics that stay current without rescanning it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.functions.text import parse_clock
from gambit.operators.feed import RAW_DATA_COLUMNS

# Feed id of rows taken over from the stored report; feeds start at 1.
REPORT_FEED_ID = 0


def report_as_raw_data(history: DataFrame) -> DataFrame:
    """Stored report rows in the ``raw_data`` layout: feed 0, ``seq`` = row_no,
    clocks read as numbers, every other value as stored."""
    return history.select(
        F.lit(REPORT_FEED_ID).cast("long").alias("feed_id"),
        F.col("row_no").cast("long").alias("seq"),
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        "game_id", "player",
        F.col("rating").try_cast("int").alias("rating"),
        "last_move", "color",
        parse_clock(F.col("wc")).alias("wc"),
        parse_clock(F.col("bc")).alias("bc"),
        "status", "winner",
    )


def append_history(history: DataFrame, batch: DataFrame) -> DataFrame:
    """UNION ALL by column name, history first, no deduplication."""
    return history.select(*RAW_DATA_COLUMNS).unionByName(batch.select(*RAW_DATA_COLUMNS))


PARTIAL_COLUMNS = ["player", "game_id", "n_moves", "sum_wc", "n_wc", "sum_bc", "n_bc", "wins"]


def player_partials(raw: DataFrame) -> DataFrame:
    """Mergeable per (player, game) partials of the player statistics.

    Sums and counts merge by addition, and a player's distinct games are the
    distinct non-NULL game keys of their partials, so statistics over any union of
    batches are exact without rereading the rows.
    """
    return raw.where(F.col("player").isNotNull()).groupBy("player", "game_id").agg(
        F.count("last_move").alias("n_moves"),
        F.sum("wc").alias("sum_wc"), F.count("wc").alias("n_wc"),
        F.sum("bc").alias("sum_bc"), F.count("bc").alias("n_bc"),
        F.count_if(F.col("winner") == F.col("player")).alias("wins"),
    )


def merge_partials(*parts: DataFrame) -> DataFrame:
    """Add partials with the same (player, game)."""
    union = parts[0].select(*PARTIAL_COLUMNS)
    for p in parts[1:]:
        union = union.unionByName(p.select(*PARTIAL_COLUMNS))
    return union.groupBy("player", "game_id").agg(
        F.sum("n_moves").alias("n_moves"),
        F.sum("sum_wc").alias("sum_wc"), F.sum("n_wc").alias("n_wc"),
        F.sum("sum_bc").alias("sum_bc"), F.sum("n_bc").alias("n_bc"),
        F.sum("wins").alias("wins"),
    )


def player_stats_from_partials(partials: DataFrame) -> DataFrame:
    """``player_stats`` published from merged partials."""
    return partials.groupBy("player").agg(
        F.count("game_id").alias("num_games"),
        F.sum("n_moves").cast("long").alias("total_moves"),
        (F.sum("sum_wc") / F.nullif(F.sum("n_wc"), F.lit(0))).alias("avg_wc"),
        (F.sum("sum_bc") / F.nullif(F.sum("n_bc"), F.lit(0))).alias("avg_bc"),
        F.sum("wins").cast("long").alias("wins"),
    )
