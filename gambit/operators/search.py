"""Game lookup by typed id or id prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gambit.functions.text import strip_space


def prefix_index(game_ids: DataFrame) -> DataFrame:
    """For every lower-cased prefix of every id (the empty one included): the
    smallest id whose lower-cased form equals it and the smallest that starts
    with it.

    Lookups then become an equi-join on the prefix instead of a scan of all ids
    per term; the map-side partial ``min`` keeps short, shared prefixes cheap.
    """
    ids = game_ids.where(F.col("game_id").isNotNull()).select(
        "game_id", F.lower("game_id").alias("lid")
    ).distinct()
    prefixes = ids.select(
        "game_id", "lid",
        F.explode(F.sequence(F.lit(0), F.length("lid"))).alias("n"),
    ).select("game_id", "lid", F.col("lid").substr(F.lit(1), F.col("n")).alias("prefix"))
    return prefixes.groupBy("prefix").agg(
        F.min(F.when(F.col("lid") == F.col("prefix"), F.col("game_id"))).alias("exact"),
        F.min("game_id").alias("first"),
    )


def find_game(terms: DataFrame, game_ids: DataFrame) -> DataFrame:
    """term_id, game_id for each lookup with an answer.

    The term is trimmed of Unicode white space and lower-cased; an id equal to it
    (ignoring case) wins, else the smallest id it prefixes. A NULL or empty term
    finds nothing; a white-space-only term finds the smallest id.
    """
    t = terms.where(F.col("term").isNotNull() & (F.col("term") != "")).select(
        "term_id", F.lower(strip_space(F.col("term"))).alias("prefix")
    )
    index = prefix_index(game_ids)
    return t.join(index, "prefix").select("term_id", F.coalesce("exact", "first").alias("game_id"))
