"""Per-game message archive.

Messages are keyed by their ``game_id`` field, else their ``id`` field, and
appended to an archive table partitioned by a hash bucket of the key, so a
lookup of one game reads one bucket and appending never rewrites earlier data.
The per-game view (all records of a game in arrival order) is an aggregation
over that table; copies of a position, wherever they were appended, count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.functions import messages as M
from gambit.operators.feed import DEFAULT_CHUNK_SPAN, attributed_messages, distinct_messages
from gambit.sources.tables import read_stored

DEFAULT_BUCKETS = 64

ARCHIVE_SCHEMA = "game_id string, feed_id bigint, seq bigint, value string, bucket int"


def _non_empty(c: Column) -> Column:
    return F.when(c != "", c)


def archive_key_column(v: Column) -> Column:
    """The first non-empty string of the message's ``game_id`` and ``id`` fields."""
    return F.coalesce(_non_empty(M.string_at(v, "$.game_id")), _non_empty(M.string_at(v, "$.id")))


def keyed_messages(envelope: DataFrame) -> DataFrame:
    """feed_id, seq, game_id, value for every keyed message (moves have no key)."""
    M.allow_repeated_keys(envelope.sparkSession)
    parsed = envelope.select("feed_id", "seq", "value", M.parse(F.col("value")).alias("_v"))
    keyed = parsed.select(
        "feed_id", "seq", "value",
        F.when(M.is_object(F.col("value"), F.col("_v")), archive_key_column(F.col("_v"))).alias("game_id"),
    )
    return keyed.where(F.col("game_id").isNotNull())


def archive_key(envelope: DataFrame) -> DataFrame:
    """feed_id, seq and archive key of each distinct keyed message."""
    return distinct_messages(keyed_messages(envelope).select("feed_id", "seq", "game_id"))


def with_bucket(keyed: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add the archive bucket of each key."""
    return keyed.select(
        F.pmod(F.xxhash64("game_id"), F.lit(buckets)).cast("int").alias("bucket"),
        "game_id", "feed_id", "seq", "value",
    )


def append_to_archive(keyed: DataFrame, root: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Append keyed messages to the archive table at ``root``.

    A game's entry is created by its first message and extended by later ones;
    nothing already stored is rewritten.
    """
    (
        with_bucket(keyed, buckets)
        # Rebalancing splits a large bucket over several writers.
        .hint("rebalance", F.col("bucket"))
        .write.mode("append")
        .partitionBy("bucket")
        .parquet(root)
    )


def read_archive(spark, root: str, game_ids: list[str] | None = None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The archive table; a lookup of given games reads only their buckets."""
    df = read_stored(spark, root, ARCHIVE_SCHEMA)
    if game_ids:
        wanted = [F.pmod(F.xxhash64(F.lit(g)), F.lit(buckets)) for g in game_ids]
        df = df.where(F.col("bucket").isin(*wanted) & F.col("game_id").isin(*game_ids))
    return df


def archive_games(keyed: DataFrame) -> DataFrame:
    """One row per key: its message texts in (feed_id, seq) order and their count.

    Copies of one position count once; equal texts at other positions are kept.
    """
    # Copies of a position have equal texts, so they meet in the set of a game.
    games = keyed.groupBy("game_id").agg(F.sort_array(F.collect_set(F.struct("feed_id", "seq", "value"))).alias("records"))
    return games.select(
        "game_id", F.transform("records", lambda r: r["value"]).alias("records"), F.size("records").cast("long").alias("n_records")
    )


def full_game_keys(envelope: DataFrame, chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Every message with a key: its own, or for a move without one, the game of
    the latest header of its feed."""
    att = attributed_messages(envelope, chunk_span, keep_all=True, extra=("value", "is_object", "game_id"))
    own = F.when(F.col("is_object"), F.coalesce(_non_empty(F.col("game_id")), _non_empty(F.col("id"))))
    carried = F.when(F.col("kind") == M.MOVE, _non_empty(F.col("ctx.game_id")))
    keyed = att.select("feed_id", "seq", "value", F.coalesce(own, carried).alias("game_id"))
    return keyed.where(F.col("game_id").isNotNull())


def game_documents(archive: DataFrame) -> DataFrame:
    """Each game's archive as one JSON array document."""
    return archive.select(
        "game_id",
        F.concat(F.lit("["), F.array_join("records", ","), F.lit("]")).alias("document"),
        "n_records",
    )


def game_file(game_id: str) -> str:
    """The name of a game's file: its id, with signs that a path can't hold written as %XX."""
    return f"{quote(game_id, safe='')}.json"


def export_game_files(documents: DataFrame, root: str) -> DataFrame:
    """Write each game's document to a file of its own in the folder ``root``, named after the game.

    A file is replaced only if its game has changed, and files of games that aren't in
    ``documents`` stay. Tasks write the files themselves, so ``root`` must be a path or address
    that every executor can reach. Returns ``game_id`` and ``written`` for each game, read from
    the written list of them at ``<root>/_games``. A task that runs again finds its files as they should be.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = fs.FileSystem.from_uri(root) if "://" in root else (fs.LocalFileSystem(), root.removeprefix("file:"))
        files.create_dir(folder, recursive=True)
        for batch in batches:
            changed = []
            for game_id, document in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                path, content = f"{folder}/{game_file(game_id)}", document.encode()
                found = files.get_file_info(path)
                same = found.type == fs.FileType.File and found.size == len(content)
                if same:
                    with files.open_input_stream(path) as stream:
                        same = stream.read() == content
                if not same:
                    with files.open_output_stream(path) as stream:
                        stream.write(content)
                changed.append(not same)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(changed, pa.bool_())], ["game_id", "written"])

    games = documents.select("game_id", "document").mapInArrow(write, "game_id string, written boolean")
    games.write.mode("overwrite").parquet(f"{root}/_games")
    return documents.sparkSession.read.parquet(f"{root}/_games")
