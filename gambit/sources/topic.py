"""Message topics: the envelope as topic records and back.

Publishing keys every message by its feed, so all messages of a feed go to one
topic partition and keep their order; subscribing maps a topic's records back to
the envelope, the message key (or, for keyless records, the partition) naming
the feed and the offset giving the position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_records(envelope: DataFrame) -> DataFrame:
    """Records to publish: key = feed id as text, value = the UTF-8 JSON message,
    grouped by key and ordered by position within each partition."""
    return (
        envelope.select(
            F.col("feed_id").cast("string").alias("key"),
            F.col("value"),
            "feed_id", "seq",
        )
        .repartition("key")
        .sortWithinPartitions("feed_id", "seq")
        .select(F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"))
    )


def publish_to_topic(envelope: DataFrame, servers: str, topic: str) -> None:
    """Send every message to ``topic`` (needs the Kafka connector on the classpath)."""
    (
        topic_records(envelope).write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def envelope_from_topic(records: DataFrame) -> DataFrame:
    """The envelope of topic records (columns key, value, partition, offset,
    timestamp as a Kafka source gives them)."""
    key = F.col("key").cast("string")
    return records.select(
        F.coalesce(key.try_cast("long"), F.col("partition").cast("long")).alias("feed_id"),
        F.col("offset").cast("long").alias("seq"),
        F.col("timestamp").cast("timestamp_ntz").alias("ts"),
        F.col("value").cast("string").alias("value"),
    )


def subscribe_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Stream a topic from its earliest offset as the envelope (needs the Kafka connector)."""
    records = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return envelope_from_topic(records)
