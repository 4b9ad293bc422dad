"""The featured game of a channel listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.functions import messages as M


def featured_game(snapshots: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """snapshot_id, channel, game_id of each listing's featured game, and the columns in ``keep``.

    The featured channel is the first, in document order, whose value is an
    object with key ``gameId``; its id must be a non-empty string, else the
    listing has none (later channels are not tried). The listing is read once
    into a map of channel to VARIANT, whose entries keep document order.
    """
    M.allow_repeated_keys(snapshots.sparkSession)
    listings = snapshots.where(M.is_object(F.col("value"), M.parse(F.col("value"))))
    parsed = listings.select("snapshot_id", *keep, F.from_json(F.col("value"), "map<string,variant>").alias("_channels"))

    def names_game(entry):
        v = entry["value"]
        return F.schema_of_variant(v).startswith("OBJECT") & M.has_key(v, "gameId")

    first = parsed.select("snapshot_id", *keep, F.get(F.filter(F.map_entries("_channels"), names_game), 0).alias("_c"))
    picked = first.select(
        "snapshot_id",
        F.col("_c.key").alias("channel"),
        M.string_at(F.col("_c.value"), "$.gameId").alias("game_id"), *keep,
    )
    return picked.where(F.col("channel").isNotNull() & (F.col("game_id") != ""))
