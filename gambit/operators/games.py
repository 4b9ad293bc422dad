"""Questions about captured games: clocks, ratings, pairings, gaps and openings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gambit.functions import messages as M
from gambit.operators import feed as FD
from gambit.operators.featured import featured_game
from gambit.operators.stats import game_outcome, seated_games


def _is_final(status: Column) -> Column:
    """Whether a header's status closes its game."""
    return F.coalesce(status != "started", F.lit(False))


def game_clock_usage(raw: DataFrame) -> DataFrame:
    """Seconds each move took, from the mover's clock before it and after it.

    Readings count within one feed, so each capture of a game is timed by itself. A clock that
    rose by its increment gives 0; a move without a reading on either end gives NULL.
    """
    earlier = Window.partitionBy("feed_id", "game_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    white = F.col("color") == "white"
    timed = raw.where("game_id IS NOT NULL").select(
        "feed_id", "seq", "game_id", "color",
        F.when(white, F.col("wc")).otherwise(F.col("bc")).alias("clock_left"),
        F.when(white, F.last("wc", True).over(earlier)).otherwise(F.last("bc", True).over(earlier)).alias("before"),
    )
    spent = F.col("before") - F.col("clock_left")
    return timed.where("color IS NOT NULL").select(
        "feed_id", "seq", "game_id", "color", "clock_left", F.when(spent < 0, 0.0).otherwise(spent).alias("seconds")
    )


def player_rating_history(envelope: DataFrame) -> DataFrame:
    """Each player's rating at the start of each game, from the first header that gives both."""
    messages = FD.decode_messages(envelope, ["feed_id", "seq", "ts"])
    sides = F.array(*(
        F.struct(F.lit(side).alias("color"), F.col(f"{side}_name").alias("player"), F.col(f"{side}_rating").alias("rating"))
        for side in ("white", "black")
    ))
    rated = messages.where((F.col("kind") == M.HEADER) & F.col("id").isNotNull()).select(
        F.col("id").alias("game_id"), "feed_id", "seq", "ts", F.inline(sides)
    )
    first = rated.where("player IS NOT NULL AND rating IS NOT NULL").groupBy("game_id", "color").agg(
        F.min_by(F.struct("player", "ts", "rating"), F.struct("feed_id", "seq")).alias("start")
    )
    return first.select("start.player", "game_id", "color", "start.ts", "start.rating")


def head_to_head(raw: DataFrame) -> DataFrame:
    """Games between every two players who met, and how many each of them won."""
    met = seated_games(raw).where("white <> black")
    won = F.when(F.col("winner") == "white", F.col("white")).when(F.col("winner") == "black", F.col("black"))
    pairs = met.select(F.least("white", "black").alias("player_a"), F.greatest("white", "black").alias("player_b"), won.alias("won"))
    return pairs.groupBy("player_a", "player_b").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.count_if(F.col("won") == F.col("player_a")).alias("wins_a"),
        F.count_if(F.col("won") == F.col("player_b")).alias("wins_b"),
    )


def featured_capture_gaps(snapshots: DataFrame, raw: DataFrame) -> DataFrame:
    """Featured games that no feed holds from start to end, to be fetched again."""
    featured = featured_game(snapshots, keep=("ts",)).groupBy("game_id").agg(
        F.count(F.lit(1)).alias("n_snapshots"), F.min("ts").alias("first_featured"), F.max("ts").alias("last_featured")
    )
    captures = raw.where("game_id IS NOT NULL").groupBy("game_id", "feed_id").agg(
        F.min(F.when(F.col("color").isNull() & (F.col("status") == "started"), F.col("seq"))).alias("started"),
        F.max(F.when(F.col("color").isNull() & _is_final(F.col("status")), F.col("seq"))).alias("ended"),
    )
    captured = captures.groupBy("game_id").agg(F.max(F.coalesce(F.expr("started < ended"), F.lit(False))).alias("complete"))
    return featured.join(captured, "game_id", "left").where("complete IS NULL OR NOT complete").select(
        "game_id", F.when(F.col("complete").isNull(), "missing").otherwise("partial").alias("gap"),
        "n_snapshots", "first_featured", "last_featured",
    )


def _export_fields(exports: DataFrame, *keep: str) -> DataFrame:
    """Id, status name, winner and moves of exported records, each only if it is a string."""
    M.allow_repeated_keys(exports.sparkSession)
    records = exports.select(*keep, M.parse(F.col("line")).alias("_v"))
    text = {name: M.string_at(F.col("_v"), f"$.{name}") for name in ("id", "status", "winner", "moves")}
    status = F.coalesce(text["status"], M.string_at(F.col("_v"), "$.status.name"))
    return records.select(*keep, *(c.alias(name) for name, c in (text | {"status": status}).items()))


def check_against_exports(exports: DataFrame, raw: DataFrame) -> DataFrame:
    """Each exported record beside the fullest capture of its game; NULLs where there is none."""
    games = raw.where("game_id IS NOT NULL")
    moves = games.groupBy("game_id", "feed_id").agg(F.count("last_move").alias("n")).groupBy("game_id").agg(F.max("n").alias("captured_moves"))
    captured = moves.join(game_outcome(games).withColumnsRenamed({"status": "last_status", "winner": "last_winner"}), "game_id")
    records = _export_fields(exports, "export_id").where("id IS NOT NULL").withColumnRenamed("id", "game_id")

    def same(exported: str, seen: str) -> Column:
        return F.when(F.col("captured_moves").isNotNull(), F.col(exported).eqNullSafe(F.col(seen)))

    return records.join(captured, "game_id", "left").select(
        "export_id", "game_id", F.size(_tokens(F.col("moves"))).cast("long").alias("exported_moves"), "captured_moves",
        same("status", "last_status").alias("same_status"), same("winner", "last_winner").alias("same_winner"),
    )


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"(?U)(\S+)"))


def opening_explorer(exports: DataFrame, max_moves: int = 10) -> DataFrame:
    """Games and wins for every line of up to ``max_moves`` first moves. Equal records are one game."""
    games = _export_fields(exports.select("line").distinct()).select("winner", F.slice(_tokens(F.col("moves")), 1, max_moves).alias("first"))
    lines = games.where(F.size("first") > 0).select(
        "winner", "first", F.explode(F.sequence(F.lit(1), F.size("first"))).alias("n_moves")
    )
    opening = F.array_join(F.slice("first", F.lit(1), F.col("n_moves")), " ")
    return lines.groupBy(opening.alias("opening"), "n_moves").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.count_if(F.col("winner") == "white").alias("white_wins"),
        F.count_if(F.col("winner") == "black").alias("black_wins"),
    )


def repair_game_history(raw: DataFrame, chunk_span: int = FD.DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Moves with their game restored from the headers around them, each game from one feed only.

    A move belongs to the header before it, unless there is none or it closed its game; then
    to the header after it, if that one closes a game. Of several feeds with a game, the one with
    most of its moves stays, then the smallest. Headers are looked up within spans of a feed, and
    across spans through one summary row for each.
    """
    rows = raw.select(
        "feed_id", "seq", "last_move", "color", F.floor(F.col("seq") / chunk_span).alias("chunk"),
        F.when(F.col("color").isNull(), F.struct("game_id", _is_final(F.col("status")).alias("final"))).alias("header"),
    )
    # Later headers are the last ones met from the end: Spark grows such a frame row by row, while
    # it reads one that reaches to the end of its partition anew for each row.
    span, feed = Window.partitionBy("feed_id", "chunk"), Window.partitionBy("feed_id")
    up_to_here, before_here = (Window.unboundedPreceding, Window.currentRow), (Window.unboundedPreceding, -1)
    at_header = F.when(F.col("header").isNotNull(), F.col("seq"))
    spans = rows.groupBy("feed_id", "chunk").agg(F.min_by("header", at_header).alias("first"), F.max_by("header", at_header).alias("last"))
    outside = spans.select(
        "feed_id", "chunk",
        F.last("last", True).over(feed.orderBy("chunk").rowsBetween(*before_here)).alias("earlier"),
        F.last("first", True).over(feed.orderBy(F.desc("chunk")).rowsBetween(*before_here)).alias("later"),
    )
    near = rows.select(
        "*",
        F.last("header", True).over(span.orderBy("seq").rowsBetween(*up_to_here)).alias("_before"),
        F.last("header", True).over(span.orderBy(F.desc("seq")).rowsBetween(*up_to_here)).alias("_after"),
    ).where("color IS NOT NULL")
    placed = near.join(outside, ["feed_id", "chunk"]).select(
        "feed_id", "seq", "last_move",
        F.coalesce("_before", "earlier").alias("before"), F.coalesce("_after", "later").alias("after"),
    )
    game = F.when(~F.col("before.final"), F.col("before.game_id")).when(F.col("after.final"), F.col("after.game_id"))
    moves = placed.select("feed_id", "seq", game.alias("game_id"), "last_move").where("game_id IS NOT NULL")
    counts = moves.groupBy("game_id", "feed_id").agg(F.count(F.lit(1)).alias("n"))
    fullest = counts.groupBy("game_id").agg(F.min_by("feed_id", F.struct(-F.col("n"), "feed_id")).alias("feed_id"))
    return moves.join(fullest, ["game_id", "feed_id"]).select("feed_id", "seq", "game_id", "last_move")
