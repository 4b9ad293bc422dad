"""Mergeable per-game partial aggregates.

Statistics and summaries that must stay current as rows arrive are kept as
partials that merge exactly: counts add, and "first" and "last" values are the
minimum and maximum of a struct led by the history order ``(feed_id, seq)``.
Merging the partials of two batches gives the partials of their union, so a
refresh touches only new rows and the partial tables, never the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.functions.text import clamp_duration, format_duration, winner_label


def _ordered(value_cols: list[str], cond):
    return F.when(cond, F.struct(F.col("feed_id").alias("f"), F.col("seq").alias("s"), *[F.col(c) for c in value_cols]))


def game_partials(raw: DataFrame) -> DataFrame:
    """Per game: move count, last status, last winner, first and last complete clocks."""
    complete = F.col("wc").isNotNull() & F.col("bc").isNotNull()
    return raw.where(F.col("game_id").isNotNull()).groupBy("game_id").agg(
        F.count("last_move").alias("n_moves"),
        F.max(_ordered(["status"], F.col("status").isNotNull())).alias("last_status"),
        F.max(_ordered(["winner"], F.col("winner").isNotNull())).alias("last_winner"),
        F.min(_ordered(["wc", "bc"], complete)).alias("first_clock"),
        F.max(_ordered(["wc", "bc"], complete)).alias("last_clock"),
    )


def side_totals(raw: DataFrame) -> DataFrame:
    """Partials per game, colour and player, from which all statistics and summaries follow.

    A single aggregation without distinct counts, so a stream can keep it as its state. Header
    rows form the side without colour and player. Its rows are partials for the functions below
    and for ``history.merge_partials``.
    """
    complete = F.col("wc").isNotNull() & F.col("bc").isNotNull()
    return raw.groupBy("game_id", "color", "player").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("last_move").alias("n_moves"),
        F.sum("wc").alias("sum_wc"), F.count("wc").alias("n_wc"),
        F.sum("bc").alias("sum_bc"), F.count("bc").alias("n_bc"),
        F.count_if(F.col("winner") == F.col("player")).alias("wins"),
        F.max(_ordered(["status"], F.col("status").isNotNull())).alias("last_status"),
        F.max(_ordered(["winner"], F.col("winner").isNotNull())).alias("last_winner"),
        F.min(_ordered(["wc", "bc"], complete)).alias("first_clock"),
        F.max(_ordered(["wc", "bc"], complete)).alias("last_clock"),
    )


def merge_game_partials(*parts: DataFrame) -> DataFrame:
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("game_id").agg(
        F.sum("n_moves").cast("long").alias("n_moves"),
        F.max("last_status").alias("last_status"),
        F.max("last_winner").alias("last_winner"),
        F.min("first_clock").alias("first_clock"),
        F.max("last_clock").alias("last_clock"),
    )


def seat_partials(raw: DataFrame) -> DataFrame:
    """Rows per (game, colour, player), the counts the modal seat is chosen from."""
    rows = raw.where(F.col("game_id").isNotNull() & F.col("color").isNotNull() & F.col("player").isNotNull())
    return rows.groupBy("game_id", "color", "player").agg(F.count(F.lit(1)).alias("n"))


def merge_seat_partials(*parts: DataFrame) -> DataFrame:
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("game_id", "color", "player").agg(F.sum("n").cast("long").alias("n"))


def game_stats_from_partials(games: DataFrame) -> DataFrame:
    return games.select(
        "game_id", F.col("n_moves").alias("total_moves"),
        F.col("last_status.status").alias("status"), F.col("last_winner.winner").alias("winner"),
    )


def summary_from_partials(games: DataFrame, seats: DataFrame) -> DataFrame:
    """The game summary from game and seat partials: the most frequent player per
    side (ties to the smallest name), joined to the game partials."""
    best = seats.groupBy("game_id", "color").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("player"))).alias("best")
    )
    seated = best.groupBy("game_id").agg(
        F.max(F.when(F.col("color") == "white", F.col("best.player"))).alias("white_player"),
        F.max(F.when(F.col("color") == "black", F.col("best.player"))).alias("black_player"),
    )
    d = clamp_duration(
        F.col("first_clock.wc"), F.col("first_clock.bc"), F.col("last_clock.wc"), F.col("last_clock.bc")
    )
    return seated.join(games, "game_id").select(
        "game_id", "white_player", "black_player", F.col("n_moves").alias("total_moves"),
        F.col("last_status.status").alias("status"),
        winner_label(F.col("last_winner.winner"), F.col("white_player"), F.col("black_player")).alias("winner_pretty"),
        format_duration(d).alias("duration"),
    )
