"""Operators over the stored report: text coercion, seats, durations, summary,
checked on hand-built rows and against DuckDB statements on the stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import compare
from gambit.functions.text import format_duration, normalize_winner, parse_clock
from gambit.operators import report as R

HISTORY = (
    "row_no bigint, timestamp timestamp_ntz, game_id string, player string, rating bigint, "
    "last_move string, color string, wc string, bc string, status string, winner string"
)


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("x"))).collect()]


def test_parse_clock(spark):
    values = ["12", "x", "NaN", " 7.5\t", "", None, "1e999", "1,000", ".5", "-3", "Infinity", "12d"]
    assert _one_col(spark, values, parse_clock) == [12.0, None, None, 7.5, None, None, None, None, 0.5, -3.0, None, None]


def test_format_duration(spark):
    values = [0.5, 1.5, 59.5, 6005.0, None]
    assert _one_col(spark, values, format_duration, "double") == ["00:00", "00:02", "01:00", "100:05", None]


def test_normalize_winner(spark):
    values = [" Blanc ", "NOIR", "remis", "Other", None, " tie\t", ""]
    assert _one_col(spark, values, normalize_winner) == ["white", "black", "draw", "other", "", "draw", ""]


def _history(spark, rows):
    full = [(i + 1, None, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, HISTORY)


def test_modal_player_ties_to_smallest_name(spark):
    rows = [("g", p, None, "m", "white", None, None, None, None) for p in ["b", "a", "Z", "b", "a", "Z"]]
    got = R.modal_player(_history(spark, rows)).collect()
    assert [(r.game_id, r.side, r.player) for r in got] == [("g", "white", "Z")]


def test_colour_labels_and_missing_side(spark):
    rows = [
        ("g", "p1", None, "m", " W ", None, None, None, None),
        ("g", "p2", None, "m", "blanc", None, None, None, None),
        ("h", "p3", None, "m", "white", None, None, None, None),
        ("h", "p4", None, "m", "rouge", None, None, None, None),
    ]
    seats = {r.game_id: (r.white_player, r.black_player) for r in R.pivot_seats(_history(spark, rows)).collect()}
    assert seats == {"g": ("p1", "p2"), "h": ("p3", None)}


def test_clock_endpoints_use_complete_rows(spark):
    clocks = [("60", None), ("58", "59"), ("50", "55"), (None, "40")]
    rows = [("g", None, None, None, None, wc, bc, None, None) for wc, bc in clocks]
    got = R.clock_duration(_history(spark, rows)).collect()
    assert [(r.game_id, r.duration_sec) for r in got] == [("g", 12.0)]


def test_missing_required_column_names_what_was_found(spark):
    df = spark.createDataFrame([(1, "g", "p")], "row_no bigint, ` Game_ID ` string, PLAYER string")
    with pytest.raises(R.MissingColumnError, match="color") as err:
        R.validate_history_columns(df)
    assert "game_id" in str(err.value) and "player" in str(err.value)


def test_resolve_stat_columns_by_name(spark):
    tab = spark.createDataFrame([("g", 3, "mate")], "game_id string, ptal_move bigint, final_status string")
    resolved = R.resolve_stat_columns(tab)
    assert resolved.columns == ["game_id", "total_moves", "status"]
    rows = [("g", "p1", None, "m", "white", None, None, None, None)]
    summary = R.build_game_summary(_history(spark, rows), tab).collect()
    assert [(r.total_moves, r.status, r.winner_pretty) for r in summary] == [(3, "mate", "—")]


def test_missing_game_tab_gives_null_statistics(spark):
    rows = [("g", "p1", None, "m", "white", "60", "60", None, None)]
    summary = R.build_game_summary(_history(spark, rows), None).collect()
    assert [(r.game_id, r.total_moves, r.status, r.winner_pretty, r.duration) for r in summary] == [
        ("g", None, None, "—", "00:00")
    ]


CASES = [
    ("coerce_clocks", lambda s, f: R.coerce_clocks(R.validate_history_columns(s.read.parquet(f"{f}/report_history.parquet")).select("row_no", "wc", "bc")), R.COERCE_CLOCKS_SQL),
    ("normalize_winner", lambda s, f: R.normalized_winners(s.read.parquet(f"{f}/report_game_stats.parquet")), R.NORMALIZE_WINNER_SQL),
    ("row_order", lambda s, f: R.row_order(s.read.parquet(f"{f}/report_history.parquet")), R.ROW_ORDER_SQL),
    ("modal_player", lambda s, f: R.modal_player(s.read.parquet(f"{f}/report_history.parquet")), R.MODAL_PLAYER_SQL),
    ("game_durations", lambda s, f: R.game_durations(s.read.parquet(f"{f}/report_history.parquet")), R.GAME_DURATIONS_SQL),
    ("clock_endpoints", lambda s, f: R.clock_endpoints(s.read.parquet(f"{f}/report_history.parquet")), R.CLOCK_ENDPOINTS_SQL),
    ("join_duration", lambda s, f: R.join_duration(s.read.parquet(f"{f}/report_history.parquet"), s.read.parquet(f"{f}/report_game_stats.parquet")), R.JOIN_DURATION_SQL),
    ("build_game_summary", lambda s, f: R.build_game_summary(s.read.parquet(f"{f}/report_history.parquet"), s.read.parquet(f"{f}/report_game_stats.parquet")), R.BUILD_GAME_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_statement(spark, request, which, name, query, sql):
    folder = request.getfixturevalue(which)
    assert compare.diff(query(spark, folder), folder, sql) == []


def test_summary_is_ordered_by_id(spark, odd):
    h = spark.read.parquet(f"{odd}/report_history.parquet")
    g = spark.read.parquet(f"{odd}/report_game_stats.parquet")
    ids = [r.game_id for r in R.build_game_summary(h, g).collect()]
    assert ids == sorted(ids, key=lambda s: s.encode("utf-8"))
