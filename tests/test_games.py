"""Questions about captured games, against plain walks of the same rows."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

import bruteforce as B
from conftest import envelope
from gambit.operators import feed as FD
from gambit.operators import games as G
from gambit.session import stage


@pytest.fixture(scope="module")
def messages(spark, odd):
    return spark.read.parquet(f"{odd}/feed_messages.parquet")


@pytest.fixture(scope="module")
def raw(messages):
    return stage(FD.enrich_feed(messages), "raw")


@pytest.fixture(scope="module")
def walked(messages):
    return B.enrich([tuple(r) for r in messages.collect()])


def _final(row):
    return row["status"] not in (None, "started")


def test_clock_usage_matches_a_walk(raw, walked):
    last, want = {}, {}
    for r in walked:
        if r["game_id"] is None:
            continue
        key = r["feed_id"], r["game_id"]
        if r["color"]:
            clock = "wc" if r["color"] == "white" else "bc"
            left, before = r[clock], last.get((*key, clock))
            want[r["feed_id"], r["seq"]] = (left, None if left is None or before is None else max(0.0, before - left))
        for clock in ("wc", "bc"):
            if r[clock] is not None:
                last[*key, clock] = r[clock]
    assert {(r.feed_id, r.seq): (r.clock_left, r.seconds) for r in G.game_clock_usage(raw).collect()} == want


def test_rating_history_keeps_the_first_complete_header(messages):
    want = {}
    for _, _, ts, value in B.distinct_positions([tuple(r) for r in messages.collect()]):
        header = B._is_json_object(value)
        if B.kind(header) != "header" or not isinstance(header["id"], str):
            continue
        for side in ("white", "black"):
            name = B._string(B._get(header, "players", side, "user", "name"))
            rating = B._integer(B._get(header, "players", side, "rating"))
            if name is not None and rating is not None:
                want.setdefault((header["id"], side), (name, ts, rating))
    got = G.player_rating_history(messages).collect()
    assert {(r.game_id, r.color): (r.player, r.ts, r.rating) for r in got} == want


def test_head_to_head_matches_a_walk(raw, walked):
    seats, winner = defaultdict(Counter), {}
    for r in walked:
        if r["game_id"] is not None and r["player"] is not None:
            seats[r["game_id"], r["color"]][r["player"]] += 1
        if r["game_id"] is not None and r["winner"] is not None:
            winner[r["game_id"]] = r["winner"]
    best = {k: min(c, key=lambda p: (-c[p], p)) for k, c in seats.items()}
    want = defaultdict(lambda: [0, 0, 0])
    for game in {g for g, _ in best}:
        white, black = best.get((game, "white")), best.get((game, "black"))
        if white is None or black is None or white == black:
            continue
        pair = tuple(sorted((white, black)))
        want[pair][0] += 1
        won = {"white": white, "black": black}.get(winner.get(game))
        if won:
            want[pair][1 + pair.index(won)] += 1
    assert {(r.player_a, r.player_b): [r.n_games, r.wins_a, r.wins_b] for r in G.head_to_head(raw).collect()} == want


@pytest.mark.parametrize("span", [3, FD.DEFAULT_CHUNK_SPAN])
def test_repaired_history_matches_a_walk(raw, walked, span):
    feeds, moves = defaultdict(list), {}
    for r in walked:
        feeds[r["feed_id"]].append(r)
    for rows in feeds.values():
        after, following = None, []
        for r in reversed(rows):
            following.append(after)
            after = after if r["color"] else r
        before = None
        for r, after in zip(rows, reversed(following), strict=True):
            if not r["color"]:
                before = r
            elif before and not _final(before):
                moves[r["feed_id"], r["seq"]] = (before["game_id"], r["last_move"])
            elif after and _final(after):
                moves[r["feed_id"], r["seq"]] = (after["game_id"], r["last_move"])
    counts = defaultdict(Counter)
    for (feed, _), (game, _) in moves.items():
        counts[game][feed] += 1
    kept = {game: min(c, key=lambda f: (-c[f], f)) for game, c in counts.items() if game is not None}
    want = {k: v for k, v in moves.items() if kept.get(v[0]) == k[0]}
    assert {(r.feed_id, r.seq): (r.game_id, r.last_move) for r in G.repair_game_history(raw, span).collect()} == want


def test_repairing_a_long_feed_takes_linear_time(raw, capsys):
    G.repair_game_history(raw).explain()
    plan = capsys.readouterr().out.lower()
    # Spark computes a frame that reaches to the end of its partition anew for each row.
    assert "unboundedpreceding" in plan
    assert "unboundedfollowing" not in plan


def _header(game, status, winner=None):
    return json.dumps({"id": game, "status": {"name": status}} | ({"winner": winner} if winner else {}))


MOVE = '{"fen":"f","lm":"e2e4"}'


def test_featured_games_without_a_whole_capture(spark):
    raw = FD.enrich_feed(envelope(spark, [_header("whole", "started"), MOVE, _header("whole", "mate"), _header("cut", "started"), MOVE]))
    listings = [(k, None, json.dumps({"Top": {"gameId": g}})) for k, g in enumerate(["whole", "cut", "cut", "gone", ""])]
    got = G.featured_capture_gaps(spark.createDataFrame(listings, "snapshot_id bigint, ts timestamp_ntz, value string"), raw)
    assert sorted((r.game_id, r.gap, r.n_snapshots) for r in got.collect()) == [("cut", "partial", 2), ("gone", "missing", 1)]


def _exports(spark, *records):
    return spark.createDataFrame([(k, json.dumps(r)) for k, r in enumerate(records)], "export_id bigint, line string")


def test_exports_beside_captures(spark):
    raw = FD.enrich_feed(envelope(spark, [_header("a", "started"), MOVE, MOVE, _header("a", "mate", "white")]))
    exports = _exports(
        spark, {"id": "a", "moves": " e4  e5\tNf3", "status": {"id": 3, "name": "mate"}, "winner": "white"},
        {"id": "a", "moves": None, "status": "draw"}, {"id": "A", "moves": ""}, {"id": 5}, {"moves": "e4"},
    )
    got = G.check_against_exports(exports, raw).orderBy("export_id").collect()
    assert [tuple(r) for r in got] == [
        (0, "a", 3, 2, True, True), (1, "a", None, 2, False, False), (2, "A", 0, None, None, None),
    ]


def test_openings_count_each_record_once(spark):
    game = {"id": "a", "moves": "e4 e5", "winner": "white"}
    exports = _exports(spark, game, game, {"id": "b", "moves": " e4\te5  Nf3", "winner": "black"}, {"id": "c"}, {"moves": " "})
    got = G.opening_explorer(exports, max_moves=2).collect()
    assert sorted(map(tuple, got)) == [("e4", 1, 2, 1, 1), ("e4 e5", 2, 2, 1, 1)]
