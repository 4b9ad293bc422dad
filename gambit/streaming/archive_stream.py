"""Stream consumers of the feed that need no attribution state: the game
archive and the featured game of channel listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gambit.operators import archive as A
from gambit.operators.featured import featured_game
from gambit.sources.tables import read_stored
from gambit.streaming.feed_stream import DEFAULT_TRIGGER


def start_archive_stream(
    envelope: DataFrame, root: str, trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
    buckets: int = A.DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Append keyed messages to the bucketed archive table at ``<root>/archive``.

    An independent consumer with its own checkpoint. The file sink commits each
    micro-batch exactly once; copies of a position that arrive in different
    micro-batches are stored twice and count once in the per-game view.
    """
    keyed = A.with_bucket(A.keyed_messages(envelope), buckets)
    writer = (
        keyed.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .partitionBy("bucket")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start(f"{root}/archive")


def start_featured_stream(
    snapshots: DataFrame, root: str, trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False
) -> StreamingQuery:
    """Append the featured game of each arriving listing to ``<root>/featured``."""
    writer = featured_game(snapshots).writeStream.format("parquet").option(
        "checkpointLocation", f"{root}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start(f"{root}/featured")


ARCHIVE_ENTRY_SCHEMA = "game_id string, entries array<struct<feed_id: bigint, seq: bigint, value: string>>, bucket int"


def merge_into_archive(keyed: DataFrame, path: str, buckets: int = A.DEFAULT_BUCKETS) -> None:
    """Merge keyed messages into the per-game archive at ``path``, a row for each game.

    Games new to the archive are created, known ones get the new messages in (feed_id, seq)
    order. A position already stored is not added again, so applying a batch twice changes
    nothing. Only the buckets of the games in the batch are read and replaced, once all of the
    new rows are written.
    """
    incoming = A.with_bucket(keyed, buckets).groupBy("bucket", "game_id").agg(
        F.collect_set(F.struct("feed_id", "seq", "value")).alias("entries")
    )
    touched = [r.bucket for r in incoming.select("bucket").distinct().collect()]
    known = read_archive(keyed.sparkSession, path).where(F.col("bucket").isin(touched))
    entries = F.array_sort(F.array_distinct(F.flatten(F.collect_list("entries"))))
    merged = known.unionByName(incoming).groupBy("bucket", "game_id").agg(entries.alias("entries"))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The per-game archive at ``path``."""
    return read_stored(spark, path, ARCHIVE_ENTRY_SCHEMA)


def archive_rows(per_game: DataFrame) -> DataFrame:
    """game_id, records, n_records of stored per-game entries."""
    return per_game.select(
        "game_id",
        F.transform("entries", lambda e: e["value"]).alias("records"),
        F.size("entries").cast("long").alias("n_records"),
    )
