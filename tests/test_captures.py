"""Landed capture files into the ordered envelope, end to end to a summary."""

from __future__ import annotations

from gambit.operators import feed as FD
from gambit.operators import summary as SU
from gambit.plans import jobs as J
from gambit.sources.captures import ingest_landed_captures, scan_capture_files

CAPTURES = "capture_id bigint, landed_at timestamp_ntz, body string"


def test_line_splitting(spark):
    bodies = [
        (1, None, 'a\r\nb\n\nc'),
        (2, None, 'x\n'),
        (3, None, ''),
        (4, None, 'p\r'),
        (5, None, '\n\nq\r\n'),
    ]
    env = ingest_landed_captures(spark.createDataFrame(bodies, CAPTURES))
    got = sorted((r.feed_id, r.seq, r.value) for r in env.collect())
    assert got == [(1, 1, "a"), (1, 2, "b"), (1, 4, "c"), (2, 1, "x"), (4, 1, "p\r"), (5, 3, "q")]


def test_matches_line_walk(spark, odd):
    captures = spark.read.parquet(f"{odd}/landed_captures.parquet")
    expected = set()
    for r in captures.collect():
        lines = r.body.split("\n")
        for i, line in enumerate(lines):
            text = line[:-1] if i < len(lines) - 1 and line.endswith("\r") else line
            if text:
                expected.add((r.capture_id, i + 1, text))
    got = {(r.feed_id, r.seq, r.value) for r in ingest_landed_captures(captures).collect()}
    assert got == expected


def test_capture_files_to_summary(spark, scratch):
    from golden import GOLDEN_FEED, GOLDEN_SUMMARY

    path = f"{scratch}/capture_7.ndjson"
    with open(path, "w") as f:
        f.write("\r\n".join(GOLDEN_FEED) + "\r\n")
    captures = scan_capture_files(spark, path)
    assert [r.capture_id for r in captures.collect()] == [7]
    out = J.capture_pipeline(captures, f"{scratch}/out")
    assert out["envelope"].count() == len(GOLDEN_FEED)
    summary = [tuple(r) for r in SU.feed_game_summary(out["raw_data"]).orderBy("game_id").collect()]
    assert summary == GOLDEN_SUMMARY
    assert out["game_stats"].count() == 4
