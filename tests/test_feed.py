"""Attribution of feed messages: golden feed, edge cases, and agreement with a
sequential walk of the feed on the stored odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import bruteforce as B
from conftest import envelope
from golden import GOLDEN_FEED, GOLDEN_GAME_STATS, GOLDEN_MOVES, GOLDEN_PLAYER_STATS, GOLDEN_SUMMARY
from gambit.operators import feed as FD
from gambit.operators import quality as Q
from gambit.operators import stats as S
from gambit.operators import summary as SU


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.mark.parametrize("span", [1 << 20, 3, 1])
def test_golden_raw_data(spark, span):
    raw = FD.enrich_feed(envelope(spark, GOLDEN_FEED), span)
    assert raw.count() == 16
    moves = raw.where(F.col("color").isNotNull())
    assert _rows(moves, ["seq", "game_id", "color", "player", "rating", "last_move"]) == sorted(GOLDEN_MOVES, key=repr)
    headers = raw.where(F.col("color").isNull())
    assert headers.count() == 7
    assert raw.columns == FD.RAW_DATA_COLUMNS


def test_golden_statistics(spark):
    raw = FD.enrich_feed(envelope(spark, GOLDEN_FEED))
    got = [
        (r.player, r.num_games, r.total_moves, round(r.avg_wc, 4), round(r.avg_bc, 4), r.wins)
        for r in S.player_stats(raw).orderBy("player").collect()
    ]
    assert got == GOLDEN_PLAYER_STATS
    assert [tuple(r) for r in S.game_stats(raw).orderBy("game_id").collect()] == GOLDEN_GAME_STATS
    summary = SU.feed_game_summary(raw).orderBy("game_id")
    assert [tuple(r) for r in summary.collect()] == GOLDEN_SUMMARY
    wins = {r.player: r.wins for r in S.player_wins(raw).collect()}
    assert wins == {"alice": 2, "bob": 0, "carol": 0}
    by_status = {r.status: r.nb_games for r in S.games_by_final_status(raw).collect()}
    assert by_status == {"resign": 1, "draw": 1, "started": 1, "outoftime": 1}


def test_header_key_presence_and_clearing(spark):
    lines = [
        '{"id":"g","fen":"f","lm":"x"}',
        '{"fen":"f","lm":"m1"}',
        '{"id":null}',
        '{"fen":"f","lm":"m2"}',
        '{"fen":"f","lm":null}',
        '{"fen":"f","lm":"m3"}',
    ]
    raw = FD.enrich_feed(envelope(spark, lines)).orderBy("seq").collect()
    assert raw[0].color is None and raw[0].game_id == "g"
    assert (raw[1].game_id, raw[1].color) == ("g", "white")
    assert raw[2].game_id is None and raw[2].color is None
    assert (raw[3].game_id, raw[3].color, raw[3].player) == (None, "white", None)
    assert (raw[4].color, raw[4].last_move) == ("black", None)
    assert raw[5].color == "white"
    assert S.game_total_moves(FD.enrich_feed(envelope(spark, lines))).collect()[0].total_moves == 1


def test_header_without_players_clears_names(spark):
    lines = [
        '{"id":"g","players":{"white":{"user":{"name":"w"},"rating":1},"black":{"user":{"name":"b"},"rating":2}}}',
        '{"fen":"f","lm":"a"}',
        '{"id":"g"}',
        '{"fen":"f","lm":"b"}',
    ]
    raw = FD.enrich_feed(envelope(spark, lines)).orderBy("seq").collect()
    assert (raw[1].player, raw[1].color) == ("w", "white")
    assert (raw[3].player, raw[3].color) == (None, "white")


def test_ill_typed_fields_become_null(spark):
    lines = [
        '{"id":"g","players":{"white":{"rating":1500},"black":{"user":{"name":"b"},"rating":"1500"}},"status":"mate"}',
        '{"fen":"f","lm":"a","wc":"12","bc":7.5}',
        '{"fen":"f","lm":"b"}',
        '{bad',
        '[1, 2]',
        '',
    ]
    raw = FD.enrich_feed(envelope(spark, lines)).orderBy("seq").collect()
    assert len(raw) == 3
    assert raw[0].status is None
    assert (raw[1].player, raw[1].rating, raw[1].wc, raw[1].bc) == (None, 1500, None, 7.5)
    assert (raw[2].player, raw[2].rating) == ("b", None)


def test_copies_of_a_position_count_once(spark):
    lines = ['{"id":"g"}', '{"fen":"f","lm":"a"}']
    env = envelope(spark, lines).unionByName(envelope(spark, lines[1:]).withColumn("seq", F.lit(2).cast("long")))
    raw = FD.enrich_feed(env)
    assert raw.count() == 2


def _compare_with_walk(spark, folder, span):
    env = spark.read.parquet(f"{folder}/feed_messages.parquet")
    expected = B.enrich([tuple(r) for r in env.collect()])
    got = sorted((r.asDict() for r in FD.enrich_feed(env, span).collect()), key=lambda d: (d["feed_id"], d["seq"]))
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        if e["timestamp"] is None:
            g = dict(g, timestamp=None)
        assert g == e


@pytest.mark.parametrize("span", [1 << 20, 5])
def test_attribution_matches_sequential_walk(spark, odd, span):
    _compare_with_walk(spark, odd, span)


def test_null_time_is_one_processing_time(spark):
    lines = ['{"id":"g"}', '{"fen":"f","lm":"a"}']
    stamps = {r.timestamp for r in FD.enrich_feed(envelope(spark, lines)).collect()}
    assert len(stamps) == 1 and None not in stamps


def test_attribution_plan_shuffles_messages_once(spark, small):
    env = spark.read.parquet(f"{small}/feed_messages.parquet")
    plan = FD.enrich_feed(env)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    # The message rows cross one exchange (by feed and span); the per-span
    # summaries cross a second, small one.
    assert plan.count("Exchange hashpartitioning(feed_id") <= 3


def test_decoding_parses_each_message_once(spark, small, capsys):
    FD.decode_messages(spark.read.parquet(f"{small}/feed_messages.parquet")).explain()
    assert capsys.readouterr().out.lower().count("parsejson(") == 1


def test_enrich_job_splits_rows_and_quarantine(spark, odd, scratch):
    from gambit.plans import jobs as J

    env = spark.read.parquet(f"{odd}/feed_messages.parquet")
    out = J.enrich_feed_job(env, scratch, chunk_span=64)
    key = lambda df: sorted(tuple(r) for r in df.select("feed_id", "seq").collect())
    assert key(out["raw_data"]) == key(FD.enrich_feed(env))
    got = sorted(tuple(r) for r in out["quarantine"].collect())
    assert got == sorted(tuple(r) for r in Q.quarantine_bad_messages(env).collect())
    n_positions = FD.distinct_messages(env).count()
    assert out["raw_data"].count() + out["quarantine"].count() == n_positions


def test_enrich_job_counts_what_it_drops(spark, scratch):
    from gambit.plans import jobs as J

    # Made-up messages: two cut short, one of no kind, sent twice.
    lines = ['{"id":"g"}', '{"id":', "[1]", '{"error":"x"}', '{"fen":"f","lm":"e2e4"}']
    env = envelope(spark, lines)
    J.enrich_feed_job(env.unionByName(env), scratch)
    counted = spark.read.parquet(f"{scratch}/dropped").collect()
    assert {r.reason: r.n_messages for r in counted} == {Q.MALFORMED: 2, Q.UNCLASSIFIED: 1}
