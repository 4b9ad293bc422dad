"""Per-player and per-game statistics over the ``raw_data`` history.

Every aggregate here is a single ``groupBy`` with map-side partial aggregation,
so a very frequent player or game reaches the final stage as one partial row per
input partition. First and last values are taken with ``min_by``/``max_by`` over
the history order ``(feed_id, seq)`` instead of sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.operators.feed import RAW_DATA_SQL

ORDER = ["feed_id", "seq"]


def history_order() -> Column:
    """The order of the history: feed first, then position."""
    return F.struct(*[F.col(c) for c in ORDER])


def last_non_null(c: str, order: Column | None = None) -> Column:
    """Value of ``c`` on the latest row (by history order) where it is not NULL."""
    order = history_order() if order is None else order
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order))


def first_non_null(c: str, order: Column | None = None) -> Column:
    order = history_order() if order is None else order
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order))


def _players(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("player").isNotNull())


def _games(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("game_id").isNotNull())


def player_num_games(raw: DataFrame) -> DataFrame:
    """Distinct games in which each player has an attributed move."""
    return _players(raw).groupBy("player").agg(F.count_distinct("game_id").alias("num_games"))


def player_total_moves(raw: DataFrame) -> DataFrame:
    """Moves with a move text, per player."""
    return _players(raw).groupBy("player").agg(F.count("last_move").alias("total_moves"))


def player_avg_clocks(raw: DataFrame) -> DataFrame:
    """Mean White and Black clock over each player's moves, whatever side they had."""
    return _players(raw).groupBy("player").agg(F.avg("wc").alias("avg_wc"), F.avg("bc").alias("avg_bc"))


def player_stats(raw: DataFrame) -> DataFrame:
    """Games, moves, mean clocks and the ``wins`` column, in one pass.

    ``wins`` counts the player's rows whose ``winner`` equals the player's name,
    as the original report did; only header rows carry a winner and they have no
    player, so it is 0. ``player_wins`` gives the real count.
    """
    return _players(raw).groupBy("player").agg(
        F.count_distinct("game_id").alias("num_games"),
        F.count("last_move").alias("total_moves"),
        F.avg("wc").alias("avg_wc"),
        F.avg("bc").alias("avg_bc"),
        F.count_if(F.col("winner") == F.col("player")).alias("wins"),
    )


def game_total_moves(raw: DataFrame) -> DataFrame:
    """Half-moves with a move text per game; 0 for a game seen only in headers."""
    return _games(raw).groupBy("game_id").agg(F.count("last_move").alias("total_moves"))


def game_outcome(raw: DataFrame) -> DataFrame:
    """Last non-NULL status and last non-NULL winner per game, chosen independently."""
    return _games(raw).groupBy("game_id").agg(
        last_non_null("status").alias("status"), last_non_null("winner").alias("winner")
    )


def game_stats(raw: DataFrame) -> DataFrame:
    """Move count, final status and final winner per game, in one pass."""
    return _games(raw).groupBy("game_id").agg(
        F.count("last_move").alias("total_moves"),
        last_non_null("status").alias("status"),
        last_non_null("winner").alias("winner"),
    )


def distinct_games(raw: DataFrame) -> DataFrame:
    """Every distinct game id of the history; NULL forms one row of its own."""
    return raw.select("game_id").distinct()


def games_by_final_status(raw: DataFrame) -> DataFrame:
    """Number of games under each final status; each game counts once."""
    return (
        game_outcome(raw).groupBy("status").agg(F.count(F.lit(1)).alias("nb_games"))
    )


def duplicate_captures(raw: DataFrame) -> DataFrame:
    """Games whose rows lie in two or more feeds: their moves count more than once."""
    return (
        _games(raw).groupBy("game_id").agg(
            F.count_distinct("feed_id").alias("n_feeds"),
            F.sort_array(F.collect_set("feed_id")).alias("feed_ids"),
            F.count("last_move").alias("n_moves"),
        ).where(F.col("n_feeds") >= 2)
    )


def seats(raw: DataFrame) -> DataFrame:
    """Most frequent player per game and colour; ties go to the smallest name."""
    rows = raw.where(F.col("game_id").isNotNull() & F.col("color").isNotNull() & F.col("player").isNotNull())
    return rows.groupBy("game_id", "color").agg(F.mode("player", deterministic=True).alias("player"))


def seated_games(raw: DataFrame) -> DataFrame:
    """game_id, its most frequent white and black player, and its final winner."""
    has_seat = F.col("color").isNotNull() & F.col("player").isNotNull()
    return raw.where(F.col("game_id").isNotNull()).groupBy("game_id").agg(
        F.mode(F.when(has_seat & (F.col("color") == "white"), F.col("player")), True).alias("white"),
        F.mode(F.when(has_seat & (F.col("color") == "black"), F.col("player")), True).alias("black"),
        last_non_null("winner").alias("winner"),
    )


def player_wins(raw: DataFrame) -> DataFrame:
    """Games each seated player won: the final winner colour is the player's seat.

    Seats and outcomes are both per-game aggregates; they are computed in one
    ``groupBy('game_id')`` and only then regrouped by player.
    """
    sides = seated_games(raw).select(
        "game_id",
        F.explode(
            F.array(
                F.struct(F.col("white").alias("player"), (F.col("winner") == "white").alias("won")),
                F.struct(F.col("black").alias("player"), (F.col("winner") == "black").alias("won")),
            )
        ).alias("s"),
    ).where(F.col("s.player").isNotNull())
    return sides.groupBy(F.col("s.player").alias("player")).agg(
        F.count_if(F.coalesce(F.col("s.won"), F.lit(False))).alias("wins")
    )


# DuckDB statements of the statistics over the attribution's ``raw_data``.

PLAYER_STATS_SQL = RAW_DATA_SQL + """
SELECT player, count(DISTINCT game_id) AS num_games, count(last_move) AS total_moves,
       avg(wc) AS avg_wc, avg(bc) AS avg_bc, count(*) FILTER (WHERE winner = player) AS wins
FROM raw_data WHERE player IS NOT NULL GROUP BY player
"""

GAME_STATS_SQL = RAW_DATA_SQL + """
SELECT game_id, count(last_move) AS total_moves,
       arg_max(status, (feed_id, seq)) FILTER (WHERE status IS NOT NULL) AS status,
       arg_max(winner, (feed_id, seq)) FILTER (WHERE winner IS NOT NULL) AS winner
FROM raw_data WHERE game_id IS NOT NULL GROUP BY game_id
"""

GAMES_BY_FINAL_STATUS_SQL = RAW_DATA_SQL + """
, outcome AS (
  SELECT game_id, arg_max(status, (feed_id, seq)) FILTER (WHERE status IS NOT NULL) AS status
  FROM raw_data WHERE game_id IS NOT NULL GROUP BY game_id
)
SELECT status, count(*) AS nb_games FROM outcome GROUP BY status
"""

PLAYER_WINS_SQL = RAW_DATA_SQL + """
, seat_counts AS (
  SELECT game_id, color, player, count(*) AS n FROM raw_data
  WHERE game_id IS NOT NULL AND color IS NOT NULL AND player IS NOT NULL GROUP BY ALL
),
seats AS (
  SELECT game_id, color, arg_min(player, (-n, player)) AS player FROM seat_counts GROUP BY game_id, color
),
outcome AS (
  SELECT game_id, arg_max(winner, (feed_id, seq)) FILTER (WHERE winner IS NOT NULL) AS winner
  FROM raw_data WHERE game_id IS NOT NULL GROUP BY game_id
)
SELECT s.player, count(*) FILTER (WHERE o.winner IS NOT NULL AND o.winner = s.color) AS wins
FROM seats s LEFT JOIN outcome o USING (game_id) GROUP BY s.player
"""

DUPLICATE_CAPTURES_SQL = RAW_DATA_SQL + """
SELECT game_id, count(DISTINCT feed_id) AS n_feeds, list_sort(list(DISTINCT feed_id)) AS feed_ids,
       count(last_move) AS n_moves
FROM raw_data WHERE game_id IS NOT NULL GROUP BY game_id HAVING count(DISTINCT feed_id) >= 2
"""

GAME_MOVE_TEXT_SQL = RAW_DATA_SQL + """
SELECT game_id,
       arg_max(status, (feed_id, seq)) FILTER (WHERE status IS NOT NULL) AS status,
       arg_max(winner, (feed_id, seq)) FILTER (WHERE winner IS NOT NULL) AS winner,
       coalesce(string_agg(last_move, ' ' ORDER BY feed_id, seq), '') AS moves,
       count(last_move) AS n_moves
FROM raw_data WHERE game_id IS NOT NULL GROUP BY game_id
"""

DISTINCT_GAMES_SQL = RAW_DATA_SQL + "SELECT DISTINCT game_id FROM raw_data"
