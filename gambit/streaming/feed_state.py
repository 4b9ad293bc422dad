"""The context a stream keeps for each feed between micro-batches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.operators.feed import FEED_STATE_SCHEMA
from gambit.plans.jobs import BATCH_COLUMN, append_batch
from gambit.session import stage
from gambit.sources.tables import read_stored
from gambit.streaming.batches import BatchTable

#: Expired contexts are stored in so many parts by feed; a batch reads those of the feeds it doesn't know.
EXPIRED_BUCKETS = 256
ENDED_AFTER = timedelta(hours=1)
CUT_AFTER = timedelta(hours=24)


def _bucket() -> Column:
    return F.pmod(F.xxhash64("feed_id"), F.lit(EXPIRED_BUCKETS)).cast("int")


class FeedState:
    """Contexts of the live feeds, as of each micro-batch, and those of expired feeds.

    A feed expires once it is ``ended_after`` older than the newest message of all and its last
    header closed its game, or ``cut_after`` older whatever its header. The state read and written for each
    batch is thus bounded by the live feeds. An expired feed's context is set aside, in a bucket of
    feeds, and taken up again only if the feed goes on. A batch of live feeds reads none of them.
    """

    def __init__(self, root: str, ended_after: timedelta = ENDED_AFTER, cut_after: timedelta = CUT_AFTER) -> None:
        self.live, self.expired = BatchTable(f"{root}/feed_state", FEED_STATE_SCHEMA), f"{root}/expired_feeds"
        self.ended_after, self.cut_after = ended_after, cut_after

    def read(self, spark: SparkSession, before: int = (1 << 62)) -> DataFrame:
        """Live feeds before batch ``before``."""
        latest = self.live.latest(spark, before)
        return self.live.read(spark, latest - 1, latest).drop(BATCH_COLUMN)

    def read_expired(self, spark: SparkSession, buckets: list[int], before: int) -> DataFrame:
        """Contexts set aside before batch ``before`` in some of the buckets."""
        some = f"{self.expired}/bucket={{{','.join(map(str, buckets))}}}"
        rows = read_stored(spark, some, f"{FEED_STATE_SCHEMA}, bucket int, {BATCH_COLUMN} bigint", base=self.expired)
        return rows.where(F.col(BATCH_COLUMN) < before).drop("bucket")

    def before(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """What the feeds of a batch need: the live feeds and those of the batch that had expired."""
        spark = batch.sparkSession
        live = self.read(spark, batch_id)
        unknown = batch.select("feed_id").distinct().join(live, "feed_id", "left_anti")
        buckets = [r[0] for r in unknown.select(_bucket()).distinct().collect()]
        if not buckets:
            return live
        back = self.read_expired(spark, buckets, batch_id).join(unknown, "feed_id", "left_semi")
        last = back.groupBy("feed_id").agg(F.max_by(F.struct(*live.columns), BATCH_COLUMN).alias("last"))
        return live.unionByName(last.select("last.*"))

    def store(self, state: DataFrame, batch_id: int) -> None:
        """Store the feeds after a batch, expired ones apart."""
        spark = state.sparkSession
        self.live.drop(spark, self.live.latest(spark, batch_id))
        state = stage(state, "feed_state")
        newest = F.lit(state.agg(F.max("newest_ts")).first()[0]).cast("timestamp_ntz")
        final = F.coalesce(F.col("header.status") != "started", F.lit(False))
        limit = F.when(final, F.lit(min(self.ended_after, self.cut_after))).otherwise(F.lit(self.cut_after))
        gone = F.coalesce(newest - F.col("newest_ts") > limit, F.lit(False))
        # Dealt by bucket, so that each is one file, however many tasks read the state.
        expired = state.where(gone).withColumn("bucket", _bucket()).repartition(EXPIRED_BUCKETS // 8, "bucket")
        append_batch(expired, self.expired, batch_id, within=("bucket",))
        self.live.write(state.where(~gone), batch_id)


def next_moves(state: DataFrame) -> DataFrame:
    """For each feed with a header or move, what a move arriving next would be attributed to."""
    seen = state.where("header IS NOT NULL OR moves > 0")
    white = F.col("header").isNotNull() & (F.col("moves") % 2 == 0) | F.col("header").isNull() & (F.col("moves") % 2 == 1)
    return seen.select(
        "feed_id", "header.game_id", F.when(white, "white").otherwise("black").alias("color"),
        F.when(white, F.col("header.white_name")).otherwise(F.col("header.black_name")).alias("player"),
        F.when(white, F.col("header.white_rating")).otherwise(F.col("header.black_rating")).alias("rating"),
    )
