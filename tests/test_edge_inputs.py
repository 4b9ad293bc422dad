"""Unusual but valid inputs: each has one right answer, worked out by hand. All texts are made up."""

from __future__ import annotations

import pytest
from conftest import ENVELOPE, envelope
from pyspark.sql import functions as F

from gambit import catalog
from gambit.functions.text import format_duration
from gambit.operators import archive, feed
from gambit.operators.featured import featured_game
from gambit.sources.captures import ingest_landed_captures
from gambit.sources.exports import land_export_lines, read_landed_exports
from gambit.streaming import catalog as streams

HEADER = '{"id":"game1","players":{"white":{"user":{"name":"ann"}},"black":{"user":{"name":"bob"}}}}'
MOVE = '{"fen":"x","lm":"e2e4","wc":10,"bc":20}'


def test_durations_of_any_finite_clock(spark):
    rows = spark.createDataFrame([(0.0,), (-0.0,), (75.5,), (6000.0,), (1e30,), (None,)], "s double")
    texts = [r[0] for r in rows.select(format_duration(F.col("s"))).collect()]
    assert texts[:4] == ["00:00", "00:00", "01:16", "100:00"]
    assert texts[4].partition(":")[0].isdigit() and len(texts[4]) > 20
    assert texts[5] is None


def test_text_after_an_object_makes_no_message(spark):
    env = envelope(spark, [HEADER, HEADER + " trailing", HEADER + HEADER, HEADER + "," + HEADER, f"[{HEADER}]", " " + MOVE + " "])
    assert [(r.seq, r.kind) for r in feed.classify_messages(env).orderBy("seq").collect()] == [(1, "header"), (6, "move")]


def test_a_repeated_key_is_still_an_object(spark):
    env = envelope(spark, ['{"id":"a","id":"b"}', MOVE])
    assert [r.game_id for r in feed.enrich_feed(env).orderBy("seq").collect()] == ["b", "b"]


def test_listings_must_be_one_object(spark):
    listing = '{"Blitz":{"gameId":"g1"}}'
    rows = spark.createDataFrame([(1, listing), (2, listing + " junk"), (3, "[]"), (4, None)], "snapshot_id long, value string")
    assert [tuple(r) for r in featured_game(rows).collect()] == [(1, "Blitz", "g1")]


def test_only_the_last_carriage_return_belongs_to_the_break(spark):
    rows = spark.createDataFrame([(1, None, "a\r\r\nb\r\nc\r")], "capture_id long, landed_at timestamp_ntz, body string")
    assert [r.value for r in ingest_landed_captures(rows).orderBy("seq").collect()] == ["a\r", "b", "c\r"]


def test_status_objects_keep_their_text_and_lines_their_carriage_return(spark, scratch):
    lines = ['{"id":"a","status":{"name":"mate","id":30,"x":null}}', '{"id":"b","status":{"id":31}}\r']
    land_export_lines(spark.createDataFrame(list(enumerate(lines)), "export_id long, line string"), f"{scratch}/lines")
    landed = read_landed_exports(spark, f"{scratch}/lines").orderBy("export_id").select("export_id", "record.status")
    assert [tuple(r) for r in landed.collect()] == [(0, '{"name":"mate","id":30,"x":null}'), (1, '{"id":31}')]


def test_an_archive_without_keys_is_empty(spark, scratch):
    archive.append_to_archive(archive.keyed_messages(envelope(spark, [MOVE])), f"{scratch}/archive")
    assert archive.archive_games(archive.read_archive(spark, f"{scratch}/archive")).count() == 0


STREAMS = {
    "stream_enrich_feed": (streams.stream_enrich_feed, catalog.raw_data),
    "stream_refresh_stats": (streams.stream_refresh_stats, catalog.player_stats),
    "stream_game_summary": (streams.stream_game_summary, catalog.feed_game_summary),
    "stream_game_archive": (streams.stream_game_archive, catalog.archive_games),
    "incremental_game_archive": (streams.incremental_game_archive, catalog.archive_games),
}


@pytest.mark.parametrize("name", STREAMS)
@pytest.mark.parametrize("lines", [[HEADER, MOVE, MOVE, HEADER.replace("game1", "game2"), MOVE], []], ids=["parts", "empty"])
def test_streams_read_tables_stored_as_folders_of_parts(spark, scratch, name, lines):
    stream, batch = STREAMS[name]
    rows = [(1, i + 1, None, v) for i, v in enumerate(lines)]
    env = spark.createDataFrame(rows, ENVELOPE).withColumn("ts", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    env.repartition(1).sortWithinPartitions("seq").write.option("maxRecordsPerFile", 10).parquet(f"{scratch}/feed_messages.parquet")
    expected = sorted(map(str, batch(spark, scratch).collect()))
    assert sorted(map(str, stream(spark, scratch).select(batch(spark, scratch).columns).collect())) == expected
    assert bool(expected) == bool(lines)
