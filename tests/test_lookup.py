"""Game lookup by id or prefix, and the featured game of channel listings."""

from __future__ import annotations

import compare
from gambit.operators.featured import featured_game
from gambit.operators.report import FIND_GAME_SQL, build_game_summary
from gambit.operators.search import find_game


def test_find_game_rules(spark):
    ids = spark.createDataFrame([("ABC1",), ("abc",), ("abd",)], "game_id string")
    terms = spark.createDataFrame(
        [(1, " ABC "), (2, "ab"), (3, ""), (4, " "), (5, "zz"), (6, None), (7, " abd\n")],
        "term_id bigint, term string",
    )
    got = {r.term_id: r.game_id for r in find_game(terms, ids).collect()}
    assert got == {1: "abc", 2: "ABC1", 4: "ABC1", 7: "abd"}


def test_find_game_matches_statement(spark, odd):
    h = spark.read.parquet(f"{odd}/report_history.parquet")
    g = spark.read.parquet(f"{odd}/report_game_stats.parquet")
    terms = spark.read.parquet(f"{odd}/search_terms.parquet")
    got = find_game(terms, build_game_summary(h, g).select("game_id"))
    assert compare.diff(got, odd, FIND_GAME_SQL) == []


def _brute_featured(value):
    import json

    try:
        obj = json.loads(value)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    for k, v in obj.items():
        if isinstance(v, dict) and "gameId" in v:
            g = v["gameId"]
            return (k, g) if isinstance(g, str) and g != "" else None
    return None


def test_featured_game_rules(spark):
    rows = [
        (1, '{"z":{},"m":{"gameId":"g1"},"a":{"gameId":"g2"}}'),
        (2, '{"m":{"gameId":""},"a":{"gameId":"g2"}}'),
        (3, "{}"),
        (4, '{"m":{"gameId":null},"a":{"gameId":"g2"}}'),
        (5, "not json"),
    ]
    snaps = spark.createDataFrame(rows, "snapshot_id bigint, value string")
    got = {r.snapshot_id: (r.channel, r.game_id) for r in featured_game(snaps).collect()}
    assert got == {1: ("m", "g1")}


def test_featured_game_matches_walk(spark, odd):
    snaps = spark.read.parquet(f"{odd}/channel_snapshots.parquet")
    expected = {}
    for r in snaps.collect():
        pick = _brute_featured(r.value)
        if pick:
            expected[r.snapshot_id] = pick
    got = {r.snapshot_id: (r.channel, r.game_id) for r in featured_game(snaps).collect()}
    assert got == expected
