"""Named stream queries over a folder of stored tables.

Each reads its table as a file stream, runs until all available input is
processed (``availableNow``), and returns what the stream published. Outputs and
checkpoints go to a fresh folder under the session's checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gambit.operators import archive as A
from gambit.operators import stats as S
from gambit.operators import summary as SU
from gambit.plans.jobs import RAW_DATA_SCHEMA
from gambit.session import new_run_folder
from gambit.sources import tables as T
from gambit.sources.captures import CAPTURE_SCHEMA, ingest_landed_captures
from gambit.streaming import archive_stream as AS
from gambit.streaming import feed_stream as FS
from gambit.streaming.feed_state import FeedState, next_moves

SNAPSHOT_SCHEMA = "snapshot_id bigint, ts timestamp_ntz, value string"


def feed_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    return _table_stream(spark, folder, T.FEED_MESSAGES, FS.ENVELOPE_SCHEMA, max_files)


def _table_stream(spark: SparkSession, folder: str, name: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A stored table as a stream, whether it is one file or a folder of parts.

    A stream takes a folder or a pattern; the bracket makes the table's own path a pattern.
    """
    return FS.stream_parquet(spark, f"{T.table_path(folder, name)[:-1]}[t]", schema, max_files)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_enrich_feed(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "stream_enrich")
    _run(FS.start_enrich_stream(feed_stream(spark, folder), root, available_now=True))
    return FS.read_raw_data(spark, root)


def stream_refresh_stats(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "stream_refresh")
    _run(FS.start_refresh_stats_stream(feed_stream(spark, folder), root, available_now=True))
    empty = S.player_stats(spark.createDataFrame([], RAW_DATA_SCHEMA))
    return T.read_stored(spark, f"{root}/player_stats", empty.schema)


def expire_feed_state(spark: SparkSession, folder: str) -> DataFrame:
    """The feeds whose context the stream still keeps after all input, and what their next move would be."""
    root = new_run_folder(spark, "stream_state")
    _run(FS.start_enrich_stream(feed_stream(spark, folder), root, available_now=True))
    return next_moves(FeedState(root).read(spark))


def follow_landed_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Game statistics kept current from capture files as they land."""
    root = new_run_folder(spark, "stream_captures")
    captures = _table_stream(spark, folder, T.LANDED_CAPTURES, CAPTURE_SCHEMA)
    _run(FS.start_refresh_stats_stream(ingest_landed_captures(captures), root, available_now=True))
    return T.read_stored(spark, f"{root}/game_stats", S.game_stats(spark.createDataFrame([], RAW_DATA_SCHEMA)).schema)


def stream_game_summary(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "stream_summary")
    _run(FS.start_game_summary_stream(feed_stream(spark, folder), root, available_now=True))
    empty = SU.feed_game_summary(spark.createDataFrame([], RAW_DATA_SCHEMA))
    return T.read_stored(spark, f"{root}/summary", empty.schema)


def stream_game_archive(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "stream_archive")
    _run(AS.start_archive_stream(feed_stream(spark, folder), root, available_now=True))
    return A.archive_games(A.read_archive(spark, f"{root}/archive"))


def stream_featured_game(spark: SparkSession, folder: str) -> DataFrame:
    root = new_run_folder(spark, "stream_featured")
    snapshots = _table_stream(spark, folder, T.CHANNEL_SNAPSHOTS, SNAPSHOT_SCHEMA)
    _run(AS.start_featured_stream(snapshots, root, available_now=True))
    return T.read_stored(spark, f"{root}/featured", "snapshot_id bigint, channel string, game_id string")


def incremental_game_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed's keyed messages into an initially empty per-game archive,
    one micro-batch at a time."""
    root = new_run_folder(spark, "incremental_archive")

    def run(batch: DataFrame, batch_id: int) -> None:
        AS.merge_into_archive(A.keyed_messages(batch), f"{root}/per_game")

    q = feed_stream(spark, folder).writeStream.foreachBatch(run).option(
        "checkpointLocation", f"{root}/_checkpoint"
    ).trigger(availableNow=True).start()
    _run(q)
    return AS.archive_rows(AS.read_archive(spark, f"{root}/per_game"))
