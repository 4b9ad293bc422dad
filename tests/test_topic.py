"""Topic records: publishing keys by feed in order; subscribing maps back."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import envelope
from gambit.sources.topic import envelope_from_topic, topic_records


def test_publish_then_subscribe_round_trip(spark):
    env = envelope(spark, ['{"id":"g"}', '{"fen":"f","lm":"é4"}'], feed_id=7).unionByName(
        envelope(spark, ['{"id":"h"}'], feed_id=9)
    )
    records = topic_records(env)
    got = [(bytes(r.key).decode(), bytes(r.value).decode()) for r in records.collect()]
    by_feed = {}
    for k, v in got:
        by_feed.setdefault(k, []).append(v)
    assert by_feed == {"7": ['{"id":"g"}', '{"fen":"f","lm":"é4"}'], "9": ['{"id":"h"}']}
    # Kafka-shaped rows as a source would give them (made up for the test).
    kafka = records.select(
        "key", "value", F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    back = envelope_from_topic(kafka)
    assert sorted((r.feed_id, r.value) for r in back.collect()) == sorted(
        (r.feed_id, r.value) for r in env.collect()
    )


def test_keyless_records_use_the_partition(spark):
    rows = [(None, bytearray(b'{"id":"g"}'), 3, 10, None)]
    df = spark.createDataFrame(rows, "key binary, value binary, partition int, offset bigint, timestamp timestamp")
    r = envelope_from_topic(df).collect()[0]
    assert (r.feed_id, r.seq, r.value) == (3, 10, '{"id":"g"}')
