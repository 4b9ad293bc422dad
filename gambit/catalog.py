"""Named queries over a folder of stored tables.

Each function takes a session and the folder holding the tables (one Parquet
dataset per table name) and returns the result DataFrame. Jobs that must write
tables write them under a fresh folder of the session's checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.functions import messages as M
from gambit.operators import archive as A
from gambit.operators import exports as X
from gambit.operators import feed as FD
from gambit.operators import games as G
from gambit.operators import history as H
from gambit.operators import quality as Q
from gambit.operators import report as R
from gambit.operators import stats as S
from gambit.operators import summary as SU
from gambit.operators.featured import featured_game as _featured_game
from gambit.operators.search import find_game as _find_game
from gambit.plans import jobs as J
from gambit.session import new_run_folder
from gambit.sources import exports as XS
from gambit.sources import tables as T
from gambit.sources.captures import ingest_landed_captures as _ingest
from gambit.sources.topic import topic_records


# ---------------------------------------------------------------- inputs

def feed(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_table(spark, folder, T.FEED_MESSAGES)


def raw_data(spark: SparkSession, folder: str) -> DataFrame:
    """``raw_data``: the attributed history of the message log."""
    return FD.enrich_feed(feed(spark, folder))


def history(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_table(spark, folder, T.REPORT_HISTORY)


def game_tab(spark: SparkSession, folder: str) -> DataFrame | None:
    if not T.table_exists(spark, folder, T.REPORT_GAME_STATS):
        return None
    return T.read_table(spark, folder, T.REPORT_GAME_STATS)


def landed_exports(spark: SparkSession, folder: str) -> DataFrame:
    work = new_run_folder(spark, "exports")
    XS.land_export_lines(T.read_table(spark, folder, T.GAME_EXPORTS), work)
    return XS.read_landed_exports(spark, work)


def export_records(spark: SparkSession, folder: str) -> DataFrame:
    return X.export_fields(landed_exports(spark, folder))


# ---------------------------------------------------------------- messages

def classify_messages(spark: SparkSession, folder: str) -> DataFrame:
    return FD.classify_messages(feed(spark, folder))


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    d = FD.decode_messages(feed(spark, folder).select("feed_id", "seq", "value"), ["feed_id", "seq"])
    return FD.distinct_messages(d.where(F.col("is_object"))).select(
        "feed_id", "seq", "id", "white_name", "white_rating", "black_name", "black_rating",
        "status_name", "winner", "fen", "lm", "wc", "bc", "game_id",
    )


def distinct_feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    return FD.distinct_messages(feed(spark, folder)).select("feed_id", "seq", "ts", "value")


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "quarantine")
    q = J.write_table(Q.quarantine_bad_messages(feed(spark, folder)), f"{root}/quarantine")
    J.write_table(Q.quarantine_counts(q), f"{root}/quarantine_counts")
    return q


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.feed_quality_report(feed(spark, folder))


def ingest_landed_captures(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "captures")
    env = _ingest(T.read_table(spark, folder, T.LANDED_CAPTURES))
    return J.write_table(env, f"{root}/envelope")


# ---------------------------------------------------------------- attribution

def _attributed(spark: SparkSession, folder: str) -> DataFrame:
    return FD.attributed_messages(feed(spark, folder))


def header_rows(spark: SparkSession, folder: str) -> DataFrame:
    d = FD.decode_messages(feed(spark, folder).select("feed_id", "seq", "value"), ["feed_id", "seq"])
    return FD.distinct_messages(d.where(F.col("kind") == M.HEADER)).select(
        "feed_id", "seq", F.col("id").alias("game_id"), "wc", "bc", F.col("status_name").alias("status"), "winner"
    )


def move_rows(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_data(spark, folder)
    return raw.where(F.col("color").isNotNull()).select(
        "feed_id", "seq", "game_id", "player", "rating", "last_move", "color", "wc", "bc"
    )


def carry_game_context(spark: SparkSession, folder: str) -> DataFrame:
    att = _attributed(spark, folder)
    return att.where(F.col("kind") == M.MOVE).select(
        "feed_id", "seq",
        F.col("ctx.game_id").alias("ctx_game_id"),
        F.col("ctx.white_name").alias("white_name"), F.col("ctx.white_rating").alias("white_rating"),
        F.col("ctx.black_name").alias("black_name"), F.col("ctx.black_rating").alias("black_rating"),
    )


def side_to_move(spark: SparkSession, folder: str) -> DataFrame:
    return move_rows(spark, folder).select("feed_id", "seq", "color")


def attribute_player(spark: SparkSession, folder: str) -> DataFrame:
    return move_rows(spark, folder).select("feed_id", "seq", "color", "player", "rating")


def stamp_ingest_time(spark: SparkSession, folder: str) -> DataFrame:
    d = FD.decode_messages(feed(spark, folder), ["feed_id", "seq", "ts"]).where(F.col("kind").isNotNull())
    return FD.distinct_messages(d).select("feed_id", "seq", F.coalesce("ts", F.localtimestamp()).alias("timestamp"))


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_data(spark, folder)
    body = [c for c in raw.columns if c not in ("feed_id", "seq")]
    return raw.select(
        "feed_id", "seq",
        F.to_json(F.struct(*body), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}).alias("value"),
    )


def enrich_feed(spark: SparkSession, folder: str) -> DataFrame:
    out = J.enrich_feed_job(feed(spark, folder), new_run_folder(spark, "enrich"))
    return out["raw_data"]


# ---------------------------------------------------------------- statistics

def player_num_games(spark: SparkSession, folder: str) -> DataFrame:
    return S.player_num_games(raw_data(spark, folder))


def player_total_moves(spark: SparkSession, folder: str) -> DataFrame:
    return S.player_total_moves(raw_data(spark, folder))


def player_avg_clocks(spark: SparkSession, folder: str) -> DataFrame:
    return S.player_avg_clocks(raw_data(spark, folder))


def player_stats(spark: SparkSession, folder: str) -> DataFrame:
    return S.player_stats(raw_data(spark, folder))


def game_total_moves(spark: SparkSession, folder: str) -> DataFrame:
    return S.game_total_moves(raw_data(spark, folder))


def game_outcome(spark: SparkSession, folder: str) -> DataFrame:
    return S.game_outcome(raw_data(spark, folder))


def game_stats(spark: SparkSession, folder: str) -> DataFrame:
    return S.game_stats(raw_data(spark, folder))


def distinct_games(spark: SparkSession, folder: str) -> DataFrame:
    return S.distinct_games(raw_data(spark, folder))


def player_wins(spark: SparkSession, folder: str) -> DataFrame:
    return S.player_wins(raw_data(spark, folder))


def games_by_final_status(spark: SparkSession, folder: str) -> DataFrame:
    return S.games_by_final_status(raw_data(spark, folder))


def duplicate_captures(spark: SparkSession, folder: str) -> DataFrame:
    return S.duplicate_captures(raw_data(spark, folder))


def approx_player_num_games(spark: SparkSession, folder: str, rsd: float = 0.02) -> DataFrame:
    raw = raw_data(spark, folder).where(F.col("player").isNotNull())
    est = raw.groupBy("player").agg(
        F.approx_count_distinct("game_id", rsd).alias("est"), F.count("game_id").alias("n")
    )
    return est.select(
        "player", F.when(F.col("n") > 0, F.greatest(F.col("est"), F.lit(1))).otherwise(F.lit(0)).cast("long").alias("num_games")
    )


def game_move_text(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_data(spark, folder).where(F.col("game_id").isNotNull())
    moves = F.when(F.col("last_move").isNotNull(), F.struct(S.history_order().alias("o"), F.col("last_move").alias("m")))
    per_game = raw.groupBy("game_id").agg(
        S.last_non_null("status").alias("status"),
        S.last_non_null("winner").alias("winner"),
        F.array_sort(F.collect_list(moves)).alias("_moves"),
    )
    return per_game.select(
        "game_id", "status", "winner",
        F.array_join(F.transform("_moves", lambda x: x["m"]), " ").alias("moves"),
        F.size("_moves").cast("long").alias("n_moves"),
    )


# ---------------------------------------------------------------- games

def game_clock_usage(spark: SparkSession, folder: str) -> DataFrame:
    return G.game_clock_usage(raw_data(spark, folder))


def player_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    return G.player_rating_history(feed(spark, folder))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return G.head_to_head(raw_data(spark, folder))


def featured_capture_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return G.featured_capture_gaps(T.read_table(spark, folder, T.CHANNEL_SNAPSHOTS), raw_data(spark, folder))


def check_against_exports(spark: SparkSession, folder: str) -> DataFrame:
    return G.check_against_exports(T.read_table(spark, folder, T.GAME_EXPORTS), raw_data(spark, folder))


def opening_explorer(spark: SparkSession, folder: str) -> DataFrame:
    return G.opening_explorer(T.read_table(spark, folder, T.GAME_EXPORTS))


def repair_game_history(spark: SparkSession, folder: str) -> DataFrame:
    """The repaired history, stored as a table of its own."""
    root = new_run_folder(spark, "repair")
    return J.write_table(G.repair_game_history(raw_data(spark, folder)), f"{root}/repaired_history")


# ---------------------------------------------------------------- summaries

def feed_game_summary(spark: SparkSession, folder: str) -> DataFrame:
    return SU.feed_game_summary(raw_data(spark, folder))


def build_game_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.build_game_summary(history(spark, folder), game_tab(spark, folder))


def capture_game_summary(spark: SparkSession, folder: str) -> DataFrame:
    out = J.capture_pipeline(T.read_table(spark, folder, T.LANDED_CAPTURES), new_run_folder(spark, "capture"))
    return SU.feed_game_summary(out["raw_data"])


def validate_history_columns(spark: SparkSession, folder: str) -> DataFrame:
    return R.validate_history_columns(history(spark, folder))


def coerce_clocks(spark: SparkSession, folder: str) -> DataFrame:
    return R.coerce_clocks(history(spark, folder).select("row_no", "wc", "bc"))


def seating_rows(spark: SparkSession, folder: str) -> DataFrame:
    return R.seating_rows(history(spark, folder)).select("row_no", "game_id", "color", "player")


def modal_player(spark: SparkSession, folder: str) -> DataFrame:
    return R.modal_player(history(spark, folder))


def pivot_seats(spark: SparkSession, folder: str) -> DataFrame:
    return R.pivot_seats(history(spark, folder))


def row_order(spark: SparkSession, folder: str) -> DataFrame:
    return R.row_order(history(spark, folder))


def game_clock_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return R.game_clock_timeline(history(spark, folder))


def clock_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    return R.clock_endpoints(history(spark, folder))


def clock_duration(spark: SparkSession, folder: str) -> DataFrame:
    return R.clock_duration(history(spark, folder))


def game_durations(spark: SparkSession, folder: str) -> DataFrame:
    return R.game_durations(history(spark, folder))


def duration_percentiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    d = R.game_durations(history(spark, folder)).where(F.col("duration_sec").isNotNull())
    q = d.agg(
        F.count(F.lit(1)).alias("n_games"),
        F.percentile_approx("duration_sec", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return q.select("n_games", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"))


def join_game_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.join_game_stats(history(spark, folder), T.read_table(spark, folder, T.REPORT_GAME_STATS))


def join_duration(spark: SparkSession, folder: str) -> DataFrame:
    return R.join_duration(history(spark, folder), T.read_table(spark, folder, T.REPORT_GAME_STATS))


def normalize_winner(spark: SparkSession, folder: str) -> DataFrame:
    return R.normalized_winners(T.read_table(spark, folder, T.REPORT_GAME_STATS))


def resolve_stat_columns(spark: SparkSession, folder: str) -> DataFrame:
    return R.resolve_stat_columns(T.read_table(spark, folder, T.REPORT_GAME_STATS))


def fill_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    return R.fill_placeholders(build_game_summary(spark, folder))


def find_game(spark: SparkSession, folder: str) -> DataFrame:
    summary = build_game_summary(spark, folder)
    return _find_game(T.read_table(spark, folder, T.SEARCH_TERMS), summary.select("game_id"))


def featured_game(spark: SparkSession, folder: str) -> DataFrame:
    return _featured_game(T.read_table(spark, folder, T.CHANNEL_SNAPSHOTS))


# ---------------------------------------------------------------- history and refresh

def append_history(spark: SparkSession, folder: str) -> DataFrame:
    return J.stored_history(history(spark, folder), raw_data(spark, folder))


def refresh_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    out = J.refresh_report_tables(raw_data(spark, folder), new_run_folder(spark, "refresh"), batch_id=1)
    return out["game_stats"]


def refresh_with_stored_history(spark: SparkSession, folder: str) -> DataFrame:
    out = J.refresh_with_stored_history(history(spark, folder), raw_data(spark, folder), new_run_folder(spark, "refresh"))
    return out["game_stats"]


def incremental_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Partials of the stored history, merged with partials of the feed rows."""
    stored = H.player_partials(H.report_as_raw_data(history(spark, folder)))
    root = new_run_folder(spark, "partials")
    partials = J.write_table(stored, f"{root}/v0")
    partials = J.write_table(H.merge_partials(partials, H.player_partials(raw_data(spark, folder))), f"{root}/v1")
    return H.player_stats_from_partials(partials)


# ---------------------------------------------------------------- archive

def archive_key(spark: SparkSession, folder: str) -> DataFrame:
    return A.archive_key(feed(spark, folder))


def archive_games(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "archive")
    A.append_to_archive(A.keyed_messages(feed(spark, folder)), f"{root}/archive")
    return A.archive_games(A.read_archive(spark, f"{root}/archive"))


def full_game_archive(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "full_archive")
    A.append_to_archive(A.full_game_keys(feed(spark, folder)), f"{root}/archive")
    return A.archive_games(A.read_archive(spark, f"{root}/archive"))


def export_game_files(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "export")
    A.append_to_archive(A.keyed_messages(feed(spark, folder)), f"{root}/archive")
    docs = A.game_documents(A.archive_games(A.read_archive(spark, f"{root}/archive")))
    A.export_game_files(docs, f"{root}/games")
    return docs


# ---------------------------------------------------------------- exported records

def scan_game_exports(spark: SparkSession, folder: str) -> DataFrame:
    return export_records(spark, folder)


def preview_records(spark: SparkSession, folder: str) -> DataFrame:
    return export_records(spark, folder).orderBy("export_id").limit(5)


def has_space_flag(spark: SparkSession, folder: str) -> DataFrame:
    return X.has_space_flag(export_records(spark, folder))


def avg_moves(spark: SparkSession, folder: str) -> DataFrame:
    out = J.batch_status_report(
        T.read_table(spark, folder, T.GAME_EXPORTS), new_run_folder(spark, "batch_report"),
        new_run_folder(spark, "exports"), show=False,
    )
    if "avg_moves" in out:
        return out["avg_moves"]
    return spark.createDataFrame([], "avg_moves double")


def avg_move_count(spark: SparkSession, folder: str) -> DataFrame:
    return X.avg_move_count(export_records(spark, folder))


def batch_status_report(spark: SparkSession, folder: str) -> DataFrame:
    out = J.batch_status_report(
        T.read_table(spark, folder, T.GAME_EXPORTS), new_run_folder(spark, "batch_report"),
        new_run_folder(spark, "exports"), show=True,
    )
    return out["games_by_status"]


# ---------------------------------------------------------------- topics

def publish_feed_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The records a publish sends: each distinct message keyed by its feed."""
    return topic_records(FD.distinct_messages(feed(spark, folder)))
