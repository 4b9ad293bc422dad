"""Statistics, joins and listings over a small made-up history, with every expected row worked out by hand."""

from __future__ import annotations

import json

import pytest

from conftest import ENVELOPE
from gambit import catalog
from gambit.operators import report as R

HISTORY = (
    "row_no bigint, timestamp timestamp_ntz, game_id string, player string, rating bigint, "
    "last_move string, color string, wc string, bc string, status string, winner string"
)


def _header(game, status="started", winner=None):
    players = {side: {"user": {"name": name}, "rating": 1500} for side, name in (("white", "ann"), ("black", "Bob"))}
    return json.dumps({"id": game, "status": {"name": status}, "players": players} | ({"winner": winner} if winner else {}))


def _move(lm, wc=None, bc=None):
    return json.dumps({"fen": "f", "lm": lm} | {k: v for k, v in (("wc", wc), ("bc", bc)) if v is not None})


@pytest.fixture(scope="module")
def feed_folder(spark, tmp_path_factory):
    """Two games between ann and Bob; a move before the first header, and one without text."""
    lines = [
        _move("a2a3", 5, 5), _header("g1"), _move("e2e4", 100, 90), _move("e7e5", 100, 80), _move(None, 95), _header("g1", "mate", "white"),
        _header("g2"), _move("d2d4", 50, 60), "{cut",
    ]
    folder = str(tmp_path_factory.mktemp("by_hand"))
    rows = spark.createDataFrame([(1, i + 1, None, v) for i, v in enumerate(lines)], ENVELOPE)
    rows.unionByName(rows.where("seq = 3")).write.parquet(f"{folder}/feed_messages.parquet")
    return folder


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (catalog.player_num_games, {("ann", 2), ("Bob", 1)}),
        (catalog.player_total_moves, {("ann", 2), ("Bob", 1)}),
        (catalog.player_avg_clocks, {("ann", (100 + 95 + 50) / 3, 75.0), ("Bob", 100.0, 80.0)}),
        (catalog.distinct_games, {(None,), ("g1",), ("g2",)}),
        (catalog.approx_player_num_games, {("ann", 2), ("Bob", 1)}),
        (catalog.game_move_text, {("g1", "mate", "white", "e2e4 e7e5", 2), ("g2", "started", None, "d2d4", 1)}),
        (catalog.duplicate_captures, set()),
    ],
)
def test_statistics(spark, feed_folder, query, expected):
    assert {tuple(r) for r in query(spark, feed_folder).collect()} == expected


def test_encoded_rows_read_back(spark, feed_folder):
    encoded = {r.seq: json.loads(r.value) for r in catalog.encode_messages(spark, feed_folder).collect()}
    assert encoded.keys() == set(range(1, 9))
    move = {k: v for k, v in encoded[4].items() if k != "timestamp"}
    assert move == {"game_id": "g1", "player": "Bob", "rating": 1500, "last_move": "e7e5", "color": "black", "wc": 100.0, "bc": 80.0}
    assert encoded[6]["status"] == "mate" and encoded[6]["winner"] == "white"


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        ("g", None, None, None, "60", "60"), ("g", "ann", "m1", "white", "59", "60"), ("g", "Bob", "m2", "black", "x", "55"),
        ("h", "cyd", "m1", "w", "10", "10"), (None, "dan", "m1", "white", "1", "1"), ("g", "ann", "m3", "white", "50", "40"),
        ("i", None, "m1", "white", None, "5"),
    ]
    full = [(n + 1, None, g, p, None, m, c, w, b, None, None) for n, (g, p, m, c, w, b) in enumerate(rows)]
    return spark.createDataFrame(full, HISTORY)


def _rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_seats_order_and_clocks(history):
    assert [r[0] for r in _rows(R.seating_rows(history).select("row_no"))] == [2, 3, 4, 6]
    assert _rows(R.row_order(history)) == [
        (1, "g", 0), (2, "g", 1), (3, "g", 2), (4, "h", 0), (5, None, None), (6, "g", 3), (7, "i", 0),
    ]
    timeline = [("g", 0, 60.0, 60.0), ("g", 1, 59.0, 60.0), ("g", 3, 50.0, 40.0), ("h", 0, 10.0, 10.0)]
    assert [tuple(r) for r in R.game_clock_timeline(history).collect()] == timeline
    assert _rows(R.game_durations(history)) == sorted([("g", 30.0, "00:30"), ("h", 0.0, "00:00"), ("i", None, None), (None, None, None)], key=repr)


def test_joins_with_the_game_tab(spark, history):
    tab = spark.createDataFrame([("g", 3, "mate", "white"), ("G", 9, "draw", None), ("z", 1, None, None)], "game_id string, nb_moves long, Status string, winner string")
    joined = [("g", "ann", "Bob", 3, "mate", "white"), ("h", "cyd", None, None, None, None)]
    assert _rows(R.join_game_stats(history, tab)) == joined
    with_duration = R.join_duration(history, tab)
    assert _rows(with_duration) == [(*joined[0], "00:30"), (*joined[1], "00:00")]
    shown = R.fill_placeholders(with_duration).where("game_id = 'h'").first()
    assert tuple(shown) == ("h", "cyd", "—", "—", "—", "—", "00:00")
