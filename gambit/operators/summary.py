"""Game summaries: seats, result and clock-derived duration per game.

A summary row is built from one ``groupBy('game_id')`` over the history: the
modal player of each side, the move count, the final status and winner, and the
clocks at the first and last complete clock reading are all per-game aggregates,
so the whole summary costs a single shuffle of the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.operators.feed import RAW_DATA_SQL
from gambit.functions.text import clamp_duration, format_duration, winner_label
from gambit.operators.stats import history_order, last_non_null

SUMMARY_COLUMNS = [
    "game_id", "white_player", "black_player", "total_moves", "status", "winner_pretty", "duration",
]


def seat_aggregates(side: Column, player: Column) -> list[Column]:
    """Modal White and Black player (ties to the smallest name) as aggregates."""
    return [
        F.mode(F.when(side == "white", player), True).alias("white_player"),
        F.mode(F.when(side == "black", player), True).alias("black_player"),
    ]


def clock_aggregates(wc: Column, bc: Column, order: Column) -> list[Column]:
    """Clocks at the first and last row that has both clocks."""
    complete = wc.isNotNull() & bc.isNotNull()
    reading = F.struct(wc.alias("wc"), bc.alias("bc"))
    key = F.when(complete, order)
    return [F.min_by(reading, key).alias("_start"), F.max_by(reading, key).alias("_end")]


def duration_seconds() -> Column:
    """Duration from the ``_start`` and ``_end`` readings of ``clock_aggregates``."""
    return clamp_duration(F.col("_start.wc"), F.col("_start.bc"), F.col("_end.wc"), F.col("_end.bc"))


def feed_game_summary(raw: DataFrame) -> DataFrame:
    """One row per game with a seat, from the ``raw_data`` history."""
    games = raw.where(F.col("game_id").isNotNull())
    seated = F.col("color").isNotNull() & F.col("player").isNotNull()
    per_game = games.groupBy("game_id").agg(
        *seat_aggregates(F.when(seated, F.col("color")), F.col("player")),
        F.count("last_move").alias("total_moves"),
        last_non_null("status").alias("status"),
        last_non_null("winner").alias("winner"),
        *clock_aggregates(F.col("wc"), F.col("bc"), history_order()),
    )
    return per_game.where(F.col("white_player").isNotNull() | F.col("black_player").isNotNull()).select(
        "game_id", "white_player", "black_player", "total_moves", "status",
        winner_label(F.col("winner"), F.col("white_player"), F.col("black_player")).alias("winner_pretty"),
        format_duration(duration_seconds()).alias("duration"),
    )


# DuckDB statement of the summary over the attribution's ``raw_data``.

FEED_GAME_SUMMARY_SQL = RAW_DATA_SQL + """
, seat_counts AS (
  SELECT game_id, color, player, count(*) AS n FROM raw_data
  WHERE game_id IS NOT NULL AND color IS NOT NULL AND player IS NOT NULL GROUP BY ALL
),
seats AS (
  SELECT game_id,
         arg_min(player, (-n, player)) FILTER (WHERE color = 'white') AS white_player,
         arg_min(player, (-n, player)) FILTER (WHERE color = 'black') AS black_player
  FROM seat_counts GROUP BY game_id
),
per_game AS (
  SELECT game_id, count(last_move) AS total_moves,
         arg_max(status, (feed_id, seq)) FILTER (WHERE status IS NOT NULL) AS status,
         arg_max(winner, (feed_id, seq)) FILTER (WHERE winner IS NOT NULL) AS winner,
         arg_min({'wc': wc, 'bc': bc}, (feed_id, seq)) FILTER (WHERE wc IS NOT NULL AND bc IS NOT NULL) AS f,
         arg_max({'wc': wc, 'bc': bc}, (feed_id, seq)) FILTER (WHERE wc IS NOT NULL AND bc IS NOT NULL) AS l
  FROM raw_data WHERE game_id IS NOT NULL GROUP BY game_id
),
joined AS (
  SELECT s.game_id, white_player, black_player, total_moves, status, winner,
         CASE WHEN f.wc + f.bc - l.wc - l.bc < 0 THEN 0 ELSE f.wc + f.bc - l.wc - l.bc END AS d,
         lower(regexp_replace(winner, '^\\s+|\\s+$', '', 'g')) AS w
  FROM seats s JOIN per_game USING (game_id)
)
SELECT game_id, white_player, black_player, total_moves, status,
  CASE WHEN w IN ('white', 'blanc') AND white_player IS NOT NULL THEN '⚪ ' || white_player
       WHEN w IN ('black', 'noir') AND black_player IS NOT NULL THEN '⚫ ' || black_player
       WHEN w IN ('draw', 'nulle', 'null', 'remis', 'remise', 'tie') THEN '½–½'
       ELSE '—' END AS winner_pretty,
  CASE WHEN d IS NOT NULL THEN
    printf('%02d:%02d', CAST(round_even(d, 0) AS BIGINT) // 60, CAST(round_even(d, 0) AS BIGINT) % 60) END AS duration
FROM joined
"""
