"""Structured Streaming jobs over the message feed.

Each micro-batch is attributed with the same span scan as the batch job, seeded
by the context of each live feed (see ``feed_state``). State and outputs are stored per batch id.
A micro-batch that is run again after a failure reads the state before it and keeps the rows it had
already stored: nothing is written twice and nothing is lost. Offsets live in the query's own checkpoint.

Statistics come from a second query, a streaming aggregation over the stored rows, whose state
Spark keeps. It publishes its tables after every micro-batch with new rows.

Within a feed, messages must arrive in ``seq`` order across micro-batches (as
on a topic partition); a copy of a position that arrives after the position
was attributed is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gambit.operators import feed as FD
from gambit.operators import history as H
from gambit.operators import partials as P
from gambit.plans.jobs import BATCH_COLUMN, RAW_DATA_SCHEMA, append_batch, write_table
from gambit.session import folder_exists
from gambit.sources.tables import read_stored
from gambit.streaming.feed_state import FeedState

ENVELOPE_SCHEMA = "feed_id bigint, seq bigint, ts timestamp_ntz, value string"
DEFAULT_TRIGGER = "60 seconds"


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """A file stream over the Parquet files that ``path``, a folder or a pattern, names, at most
    ``max_files`` new files per micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _start(frame: DataFrame, run: Callable[[DataFrame, int], None], checkpoint: str, trigger: str | None, available_now: bool) -> StreamingQuery:
    writer = frame.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)
    return writer.start()


def attribute_batch(
    batch: DataFrame, batch_id: int, root: str, chunk_span: int = FD.DEFAULT_CHUNK_SPAN, state: FeedState | None = None
) -> DataFrame:
    """Attribute one micro-batch, store its rows as batch ``batch_id`` of
    ``raw_data`` and the feed state after it; returns the stored rows."""
    spark = batch.sparkSession
    state = state or FeedState(root)
    # Messages of every kind show that a feed is live.
    att, new_state = FD.attribute_with_state(batch, state.before(batch, batch_id), chunk_span, keep_all=True)
    rows_path = f"{root}/raw_data"
    # The partition of a batch appears at once, by a rename. Queries that follow the table may have read it.
    if not folder_exists(spark, f"{rows_path}/{BATCH_COLUMN}={batch_id}"):
        append_batch(FD.raw_data_from_attributed(att.where("kind IS NOT NULL")), rows_path, batch_id)
    state.store(new_state, batch_id)
    rows = read_stored(spark, rows_path, f"{RAW_DATA_SCHEMA}, {BATCH_COLUMN} bigint")
    return rows.where(F.col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN)


def start_enrich_stream(
    envelope: DataFrame, root: str, trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
    chunk_span: int = FD.DEFAULT_CHUNK_SPAN,
) -> StreamingQuery:
    """Attribute a message stream into ``<root>/raw_data``, keeping per-feed
    context across micro-batches and restarts (checkpoint in ``<root>/_checkpoint``)."""
    state = FeedState(root)

    def run(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        attribute_batch(batch, batch_id, root, chunk_span, state)

    return _start(envelope, run, f"{root}/_checkpoint", trigger, available_now)


def read_raw_data(spark: SparkSession, root: str) -> DataFrame:
    return read_stored(spark, f"{root}/raw_data", f"{RAW_DATA_SCHEMA}, {BATCH_COLUMN} bigint").drop(BATCH_COLUMN)


CYCLE_SCHEMA = "rows_added bigint"


def _follow_history(
    spark: SparkSession, root: str, name: str, publish: Callable[[DataFrame], None], trigger: str | None, available_now: bool
) -> StreamingQuery:
    """Aggregate ``<root>/raw_data`` as it grows, and publish from the totals after each micro-batch with new rows."""
    # The pattern leaves out rows still being written, and lets the stream start before its table exists.
    rows = stream_parquet(spark, f"{root}/raw_data/{BATCH_COLUMN}=*", RAW_DATA_SCHEMA)

    def run(totals: DataFrame, batch_id: int) -> None:
        # Stored once, since every read of the frame itself would aggregate again.
        publish(write_table(totals, f"{root}/{name}_totals"))

    writer = P.side_totals(rows).writeStream.outputMode("complete").foreachBatch(run).option("checkpointLocation", f"{root}/_{name}")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)
    return writer.start()


def _refresh(
    envelope: DataFrame, root: str, name: str, publish: Callable[[DataFrame], None], trigger: str | None, available_now: bool, chunk_span: int
) -> StreamingQuery:
    state = FeedState(root)

    def run(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        added = attribute_batch(batch, batch_id, root, chunk_span, state).count()
        if added:
            append_batch(batch.sparkSession.createDataFrame([(added,)], CYCLE_SCHEMA), f"{root}/cycles", batch_id)
            print(f"cycle {batch_id}: {added} rows added to raw_data")

    attribution = _start(envelope, run, f"{root}/_checkpoint", trigger, available_now)
    if available_now:
        attribution.awaitTermination()
    return _follow_history(envelope.sparkSession, root, name, publish, trigger, available_now)


def start_refresh_stats_stream(
    envelope: DataFrame, root: str, trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
    chunk_span: int = FD.DEFAULT_CHUNK_SPAN,
) -> StreamingQuery:
    """Append new attributed rows to ``<root>/raw_data``, logging how many in ``<root>/cycles``, and
    republish ``player_stats`` and ``game_stats`` over all history whenever there are any.

    Two queries run side by side; the one that publishes is returned. With ``available_now`` it
    starts once all messages are attributed.
    """

    def publish(totals: DataFrame) -> None:
        players = H.merge_partials(totals.where("player IS NOT NULL"))
        write_table(H.player_stats_from_partials(players), f"{root}/player_stats")
        games = P.merge_game_partials(totals.where("game_id IS NOT NULL"))
        write_table(P.game_stats_from_partials(games), f"{root}/game_stats")

    return _refresh(envelope, root, "statistics", publish, trigger, available_now, chunk_span)


def start_game_summary_stream(
    envelope: DataFrame, root: str, trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
    chunk_span: int = FD.DEFAULT_CHUNK_SPAN,
) -> StreamingQuery:
    """Keep ``<root>/summary`` equal to the batch game summary of all messages so far; runs like
    ``start_refresh_stats_stream``."""

    def publish(totals: DataFrame) -> None:
        games = totals.where("game_id IS NOT NULL")
        seats = P.merge_seat_partials(games.where("color IS NOT NULL AND player IS NOT NULL"))
        write_table(P.summary_from_partials(P.merge_game_partials(games), seats), f"{root}/summary")

    return _refresh(envelope, root, "summaries", publish, trigger, available_now, chunk_span)
