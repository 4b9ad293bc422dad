"""Capture health: per-feed counts, quarantine of unusable messages, redelivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.functions import messages as M
from gambit.operators.feed import DEFAULT_CHUNK_SPAN, attributed_messages, decode_messages, distinct_messages

MALFORMED = "malformed"
UNCLASSIFIED = "unclassified"


def quarantine_bad_messages(envelope: DataFrame) -> DataFrame:
    """Distinct positions the attribution drops, with the reason.

    ``malformed``: the value is not a JSON object (cut lines, other JSON types,
    empty text); ``unclassified``: an object that is neither header nor move.
    """
    d = decode_messages(envelope.select("feed_id", "seq", "ts", "value"), ["feed_id", "seq", "ts", "value"])
    reason = F.when(~F.col("is_object"), F.lit(MALFORMED)).otherwise(F.lit(UNCLASSIFIED))
    return distinct_messages(d.where(F.col("kind").isNull())).select("feed_id", "seq", "ts", "value", reason.alias("reason"))


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("n_messages"))


def feed_quality_report(envelope: DataFrame, chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Per feed: rows, distinct positions, headers, moves, drops, moves before the
    first header, distinct header ids, seq range and time range.

    The attribution already knows, for every move, whether a header preceded it,
    so orphan moves need no second pass; the raw row count (copies included) is a
    separate per-feed count joined on the feed id, one row per feed.
    """
    att = attributed_messages(envelope, chunk_span, keep_all=True)
    header = F.col("kind") == M.HEADER
    move = F.col("kind") == M.MOVE
    per_feed = att.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(header).alias("n_headers"),
        F.count_if(move).alias("n_moves"),
        F.count_if(F.col("kind").isNull()).alias("n_dropped"),
        F.count_if(move & F.col("ctx").isNull()).alias("n_orphan_moves"),
        F.count_distinct(F.when(header, F.col("id"))).alias("n_games"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    rows = envelope.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return per_feed.join(rows, "feed_id").select(
        "feed_id", "n_rows", "n_messages", "n_headers", "n_moves", "n_dropped", "n_orphan_moves",
        "n_games", "first_seq", "last_seq", "first_ts", "last_ts",
    )
