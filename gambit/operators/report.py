"""Operators over the stored report: the history kept as a table and its game tab.

The stored history holds clocks as text, colour labels in any case or language,
and may lack a start or final header; the game tab may repeat games or lack some.
These operators conform and coerce that input and build the searchable game
summary from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gambit.functions.text import (
    DASH, clamp_duration, format_duration, normalize_winner, parse_clock, strip_space, winner_label,
)
from gambit.operators.summary import clock_aggregates, duration_seconds, seat_aggregates

REQUIRED_HISTORY_COLUMNS = ["game_id", "player", "color"]


class MissingColumnError(ValueError):
    """The stored history lacks a column the summary needs."""


def conform_columns(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Trim and lower-case column names; fail, listing what was found, if a
    required column is missing."""
    names = [str(c).strip().lower() for c in df.columns]
    for need in required or []:
        if need not in names:
            raise MissingColumnError(f"missing column '{need}' in the history; columns found: {names}")
    return df.toDF(*names)


def validate_history_columns(history: DataFrame) -> DataFrame:
    return conform_columns(history, REQUIRED_HISTORY_COLUMNS)


def coerce_clocks(history: DataFrame) -> DataFrame:
    """Clock texts as numbers (bad values NULL); other columns unchanged."""
    cols = []
    for c in history.columns:
        cols.append(parse_clock(F.col(c)).alias(c) if c in ("wc", "bc") else F.col(c))
    return history.select(*cols)


def seating_rows(history: DataFrame) -> DataFrame:
    """History rows that can seat a player: game, colour and player all present."""
    return history.where(
        F.col("game_id").isNotNull() & F.col("color").isNotNull() & F.col("player").isNotNull()
    )


def side_of(color: Column) -> Column:
    """Normalised side of a colour label: trimmed and lower-cased, a label starting
    with ``w`` is White and with ``b`` Black (so ``blanc`` is Black); else NULL."""
    s = F.lower(strip_space(color))
    return F.when(s.startswith("w"), F.lit("white")).when(s.startswith("b"), F.lit("black"))


def modal_player(history: DataFrame) -> DataFrame:
    """Most frequent player per game and side; ties to the smallest name."""
    rows = seating_rows(history).select("game_id", side_of(F.col("color")).alias("side"), "player")
    return rows.where(F.col("side").isNotNull()).groupBy("game_id", "side").agg(
        F.mode("player", True).alias("player")
    )


def _seat_side() -> Column:
    """Side of a seating row, NULL for rows that cannot seat."""
    can_seat = F.col("game_id").isNotNull() & F.col("color").isNotNull() & F.col("player").isNotNull()
    return F.when(can_seat, side_of(F.col("color")))


def pivot_seats(history: DataFrame) -> DataFrame:
    """White and Black player side by side, one row per game with a seat.

    Both sides come out of one ``groupBy('game_id')``; both columns always exist.
    """
    per_game = history.where(F.col("game_id").isNotNull()).groupBy("game_id").agg(
        *seat_aggregates(_seat_side(), F.col("player"))
    )
    return per_game.where(F.col("white_player").isNotNull() | F.col("black_player").isNotNull())


def row_order(history: DataFrame) -> DataFrame:
    """Zero-based position of each row within its game, by ``row_no``.

    Rows without a game are kept apart with a NULL position, so the missing id
    does not become one huge window partition.
    """
    w = Window.partitionBy("game_id").orderBy("row_no")
    keyed = history.where(F.col("game_id").isNotNull()).select(
        "row_no", "game_id", (F.row_number().over(w) - 1).cast("long").alias("row_order")
    )
    unkeyed = history.where(F.col("game_id").isNull()).select(
        "row_no", "game_id", F.lit(None).cast("long").alias("row_order")
    )
    return keyed.unionByName(unkeyed)


def game_clock_timeline(history: DataFrame) -> DataFrame:
    """Complete clock readings per game in arrival order, with their row order."""
    clocks = coerce_clocks(history.select("row_no", "game_id", "wc", "bc"))
    w = Window.partitionBy("game_id").orderBy("row_no")
    ordered = clocks.where(F.col("game_id").isNotNull()).select(
        "game_id", (F.row_number().over(w) - 1).cast("long").alias("row_order"), "wc", "bc"
    )
    return ordered.where(F.col("wc").isNotNull() & F.col("bc").isNotNull()).orderBy("game_id", "row_order")


def clock_endpoints(history: DataFrame) -> DataFrame:
    """Clocks at the first and last complete reading of each game.

    Row order within a game follows ``row_no``, so the endpoints are a min_by and
    max_by on ``row_no`` in one aggregation, without numbering the rows.
    """
    clocks = coerce_clocks(history.select("row_no", "game_id", "wc", "bc"))
    per_game = clocks.where(F.col("game_id").isNotNull()).groupBy("game_id").agg(
        *clock_aggregates(F.col("wc"), F.col("bc"), F.col("row_no"))
    )
    return per_game.where(F.col("_start").isNotNull()).select(
        "game_id",
        F.col("_start.wc").alias("start_wc"), F.col("_start.bc").alias("start_bc"),
        F.col("_end.wc").alias("end_wc"), F.col("_end.bc").alias("end_bc"),
    )


def clock_duration(history: DataFrame) -> DataFrame:
    """Played time per game from the drop in the two clocks, floored at 0."""
    e = clock_endpoints(history)
    return e.select(
        "game_id",
        clamp_duration(F.col("start_wc"), F.col("start_bc"), F.col("end_wc"), F.col("end_bc")).alias("duration_sec"),
    )


def game_durations(history: DataFrame) -> DataFrame:
    """Every distinct game id (NULL included) with its duration in seconds and as text."""
    clocks = coerce_clocks(history.select("row_no", "game_id", "wc", "bc"))
    per_game = clocks.groupBy("game_id").agg(*clock_aggregates(F.col("wc"), F.col("bc"), F.col("row_no")))
    sec = F.when(F.col("game_id").isNotNull(), duration_seconds())
    return per_game.select("game_id", sec.alias("duration_sec")).select(
        "game_id", "duration_sec", format_duration(F.col("duration_sec")).alias("duration")
    )


def resolve_stat_columns(game_stats: DataFrame) -> DataFrame:
    """Keep ``game_id`` and the first column whose conformed name contains
    ``move``, ``status`` and ``winner``, renamed; a column is absent if none does."""
    conformed = conform_columns(game_stats)
    names = conformed.columns
    picked = [F.col("game_id")]
    for needle, out in (("move", "total_moves"), ("status", "status"), ("winner", "winner")):
        match = next((c for c in names if needle in c), None)
        if match is not None:
            picked.append(F.col(f"`{match}`").alias(out))
    return conformed.select(*picked)


def join_game_stats(history: DataFrame, game_stats: DataFrame) -> DataFrame:
    """Seated games left-joined to the stored game tab on the exact game id."""
    seats = pivot_seats(history)
    stats = _stats_columns(game_stats)
    return seats.join(stats, "game_id", "left").select(
        "game_id", "white_player", "black_player", "total_moves", "status", "winner"
    )


def _stats_columns(game_stats: DataFrame) -> DataFrame:
    """The game tab with total_moves, status and winner, NULL where not found."""
    resolved = resolve_stat_columns(game_stats)
    cols = [F.col("game_id")]
    for name, dtype in (("total_moves", "bigint"), ("status", "string"), ("winner", "string")):
        cols.append((F.col(name) if name in resolved.columns else F.lit(None)).cast(dtype).alias(name))
    return resolved.select(*cols)


def join_duration(history: DataFrame, game_stats: DataFrame) -> DataFrame:
    """``join_game_stats`` rows with the formatted duration of their game."""
    durations = game_durations(history).where(F.col("game_id").isNotNull()).select("game_id", "duration")
    return join_game_stats(history, game_stats).join(durations, "game_id", "left")


def build_game_summary(history: DataFrame, game_stats: DataFrame | None) -> DataFrame:
    """The searchable game summary from the stored history and game tab.

    Seats and clock endpoints are computed together in one aggregation of the
    history; the game tab is then joined on the exact id. A missing game tab
    (``None``) gives NULL statistics. Rows are ordered by ``game_id``.
    """
    history = validate_history_columns(history)
    clocks_known = "wc" in history.columns and "bc" in history.columns
    wc = parse_clock(F.col("wc")) if clocks_known else F.lit(None).cast("double")
    bc = parse_clock(F.col("bc")) if clocks_known else F.lit(None).cast("double")
    order = F.col("row_no")
    per_game = history.where(F.col("game_id").isNotNull()).groupBy("game_id").agg(
        *seat_aggregates(_seat_side(), F.col("player")),
        *clock_aggregates(wc, bc, order),
    )
    seated = per_game.where(F.col("white_player").isNotNull() | F.col("black_player").isNotNull()).select(
        "game_id", "white_player", "black_player", format_duration(duration_seconds()).alias("duration")
    )
    if game_stats is None:
        joined = seated.select(
            "*",
            F.lit(None).cast("bigint").alias("total_moves"),
            F.lit(None).cast("string").alias("status"),
            F.lit(None).cast("string").alias("winner"),
        )
    else:
        joined = seated.join(_stats_columns(game_stats), "game_id", "left")
    return joined.select(
        "game_id", "white_player", "black_player", "total_moves", "status",
        winner_label(F.col("winner"), F.col("white_player"), F.col("black_player")).alias("winner_pretty"),
        "duration",
    ).orderBy("game_id")


def fill_placeholders(summary: DataFrame) -> DataFrame:
    """Every summary column as display text, a dash for each missing value."""
    return summary.select(
        *[F.coalesce(F.col(c).cast("string"), F.lit(DASH)).alias(c) for c in summary.columns]
    )


def normalized_winners(game_stats: DataFrame) -> DataFrame:
    return game_stats.select("row_no", normalize_winner(F.col("winner")).alias("winner_norm"))


# DuckDB statements of the report operators, over views ``report_history``,
# ``report_game_stats`` and ``search_terms``. Unicode white space is the
# White_Space property: ASCII controls \t to \r, U+0085 and the Z categories.
def _strip_sql(x: str) -> str:
    return f"regexp_replace({x}, '^[\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]+|[\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]+$', '', 'g')"


def _clock_sql(x: str) -> str:
    t = _strip_sql(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END"
    )


def _side_sql(x: str) -> str:
    s = f"lower({_strip_sql(x)})"
    return f"CASE WHEN starts_with({s}, 'w') THEN 'white' WHEN starts_with({s}, 'b') THEN 'black' END"


def _winner_sql(x: str) -> str:
    s = f"lower({_strip_sql(x)})"
    return (
        f"CASE WHEN {x} IS NULL THEN '' WHEN {s} IN ('white', 'blanc') THEN 'white' "
        f"WHEN {s} IN ('black', 'noir') THEN 'black' "
        f"WHEN {s} IN ('draw', 'nulle', 'null', 'remis', 'remise', 'tie') THEN 'draw' ELSE {s} END"
    )


def _duration_sql(d: str) -> str:
    return (
        f"CASE WHEN {d} IS NOT NULL THEN printf('%02d:%02d', CAST(round_even({d}, 0) AS BIGINT) // 60, "
        f"CAST(round_even({d}, 0) AS BIGINT) % 60) END"
    )


COERCE_CLOCKS_SQL = f"SELECT row_no, {_clock_sql('wc')} AS wc, {_clock_sql('bc')} AS bc FROM report_history"

NORMALIZE_WINNER_SQL = f"SELECT row_no, {_winner_sql('winner')} AS winner_norm FROM report_game_stats"

SEATING_ROWS_SQL = """
SELECT row_no, game_id, color, player FROM report_history
WHERE game_id IS NOT NULL AND color IS NOT NULL AND player IS NOT NULL
"""

ROW_ORDER_SQL = """
SELECT row_no, game_id,
       CASE WHEN game_id IS NOT NULL THEN row_number() OVER (PARTITION BY game_id ORDER BY row_no) - 1 END AS row_order
FROM report_history
"""

_SEATS_SQL = f"""
seat_counts AS (
  SELECT game_id, side, player, count(*) AS n FROM (
    SELECT game_id, player, {_side_sql('color')} AS side FROM report_history
    WHERE game_id IS NOT NULL AND color IS NOT NULL AND player IS NOT NULL
  ) WHERE side IS NOT NULL GROUP BY ALL
),
modal AS (SELECT game_id, side, arg_min(player, (-n, player)) AS player FROM seat_counts GROUP BY game_id, side),
seats AS (
  SELECT game_id, max(player) FILTER (WHERE side = 'white') AS white_player,
         max(player) FILTER (WHERE side = 'black') AS black_player
  FROM modal GROUP BY game_id
)"""

_CLOCKS_SQL = f"""
clocks AS (SELECT row_no, game_id, {_clock_sql('wc')} AS wc, {_clock_sql('bc')} AS bc FROM report_history),
ends AS (
  SELECT game_id,
         arg_min({{'wc': wc, 'bc': bc}}, row_no) FILTER (WHERE wc IS NOT NULL AND bc IS NOT NULL) AS f,
         arg_max({{'wc': wc, 'bc': bc}}, row_no) FILTER (WHERE wc IS NOT NULL AND bc IS NOT NULL) AS l
  FROM clocks GROUP BY game_id
),
durations AS (
  SELECT game_id,
         CASE WHEN game_id IS NULL OR f IS NULL THEN NULL
              WHEN f.wc + f.bc - l.wc - l.bc < 0 THEN 0.0 ELSE f.wc + f.bc - l.wc - l.bc END AS duration_sec
  FROM ends
)"""

MODAL_PLAYER_SQL = f"WITH {_SEATS_SQL} SELECT game_id, side, player FROM modal"

PIVOT_SEATS_SQL = f"WITH {_SEATS_SQL} SELECT game_id, white_player, black_player FROM seats"

GAME_DURATIONS_SQL = f"""WITH {_CLOCKS_SQL}
SELECT game_id, duration_sec, {_duration_sql('duration_sec')} AS duration FROM durations"""

CLOCK_ENDPOINTS_SQL = f"""WITH {_CLOCKS_SQL}
SELECT game_id, f.wc AS start_wc, f.bc AS start_bc, l.wc AS end_wc, l.bc AS end_bc
FROM ends WHERE game_id IS NOT NULL AND f IS NOT NULL"""

CLOCK_DURATION_SQL = f"""WITH {_CLOCKS_SQL}
SELECT game_id, duration_sec FROM durations WHERE game_id IS NOT NULL AND duration_sec IS NOT NULL"""

GAME_CLOCK_TIMELINE_SQL = f"""WITH {_CLOCKS_SQL}, ordered AS (
  SELECT game_id, row_number() OVER (PARTITION BY game_id ORDER BY row_no) - 1 AS row_order, wc, bc
  FROM clocks WHERE game_id IS NOT NULL
)
SELECT game_id, row_order, wc, bc FROM ordered WHERE wc IS NOT NULL AND bc IS NOT NULL
ORDER BY game_id, row_order"""

JOIN_GAME_STATS_SQL = f"""WITH {_SEATS_SQL}
SELECT s.game_id, white_player, black_player, g.total_moves, g.status, g.winner
FROM seats s LEFT JOIN report_game_stats g USING (game_id)"""

JOIN_DURATION_SQL = f"""WITH {_SEATS_SQL}, {_CLOCKS_SQL}
SELECT s.game_id, white_player, black_player, g.total_moves, g.status, g.winner,
       {_duration_sql('d.duration_sec')} AS duration
FROM seats s LEFT JOIN report_game_stats g USING (game_id) LEFT JOIN durations d USING (game_id)"""

BUILD_GAME_SUMMARY_SQL = f"""WITH {_SEATS_SQL}, {_CLOCKS_SQL}, joined AS (
  SELECT s.game_id, white_player, black_player, g.total_moves, g.status, g.winner,
         {_winner_sql('g.winner')} AS w, d.duration_sec
  FROM seats s LEFT JOIN report_game_stats g USING (game_id) LEFT JOIN durations d USING (game_id)
)
SELECT game_id, white_player, black_player, total_moves, status,
  CASE WHEN w = 'white' AND white_player IS NOT NULL THEN '⚪ ' || white_player
       WHEN w = 'black' AND black_player IS NOT NULL THEN '⚫ ' || black_player
       WHEN w = 'draw' THEN '½–½' ELSE '—' END AS winner_pretty,
  {_duration_sql('duration_sec')} AS duration
FROM joined ORDER BY game_id"""

FILL_PLACEHOLDERS_SQL = f"""SELECT game_id, coalesce(white_player, '—') AS white_player,
  coalesce(black_player, '—') AS black_player, coalesce(CAST(total_moves AS VARCHAR), '—') AS total_moves,
  coalesce(status, '—') AS status, coalesce(winner_pretty, '—') AS winner_pretty,
  coalesce(duration, '—') AS duration
FROM ({BUILD_GAME_SUMMARY_SQL}) ORDER BY game_id"""

FIND_GAME_SQL = f"""WITH {_SEATS_SQL},
ids AS (SELECT DISTINCT game_id, lower(game_id) AS lid FROM seats),
terms AS (
  SELECT term_id, lower({_strip_sql('term')}) AS t FROM search_terms WHERE term IS NOT NULL AND term <> ''
),
exact AS (SELECT term_id, min(game_id) AS game_id FROM terms JOIN ids ON lid = t GROUP BY term_id),
prefixed AS (SELECT term_id, min(game_id) AS game_id FROM terms JOIN ids ON starts_with(lid, t) GROUP BY term_id)
SELECT term_id, coalesce(e.game_id, p.game_id) AS game_id
FROM prefixed p LEFT JOIN exact e USING (term_id)"""
