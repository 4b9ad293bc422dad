"""Tables that streams keep: sizes, deletion of old parts, and expiry of feeds."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

import bruteforce as B
from conftest import ENVELOPE
from gambit import catalog
from gambit.operators.feed import FEED_STATE_SCHEMA
from gambit.streaming import catalog as streams
from gambit.streaming import feed_stream as FS
from gambit.streaming.feed_state import FeedState, next_moves
from gambit.submit import main


def _header(game, status):
    players = {side: {"user": {"name": f"{game}-{side}"}, "rating": 1500} for side in ("white", "black")}
    return json.dumps({"id": game, "status": {"name": status}, "players": players})


def test_expired_feeds_leave_the_state_and_come_back(spark, scratch, monkeypatch):
    start, move = datetime(2026, 1, 1), '{"fen":"f","lm":"e2e4"}'
    read, reads = FeedState.read_expired, []
    monkeypatch.setattr(FeedState, "read_expired", lambda *given: reads.append(given[-1]) or read(*given))
    batches = [
        [(1, 1, 0, _header("ended", "mate")), (2, 1, 0, _header("open", "started")), (2, 2, 0, move), (3, 1, None, move), (6, 1, 0, "{}")],
        [(4, 1, 2, _header("later", "started"))],
        [(1, 2, 3, move)],
        [(1, 3, 3, move), (4, 2, 3, move)],
        [(5, 1, 30, "{}")],
    ]
    state, kept, rows = FeedState(scratch), [], []
    for k, batch in enumerate(batches):
        timed = [(f, s, None if h is None else start + timedelta(hours=h), v) for f, s, h, v in batch]
        rows += timed
        FS.attribute_batch(spark.createDataFrame(timed, ENVELOPE), k, scratch, state=state)
        kept.append({r.feed_id: (r.game_id, r.color, r.player) for r in next_moves(state.read(spark)).collect()})
    open_game, cut, later = ("open", "black", "open-black"), (None, "white", None), ("later", "white", "later-white")
    assert kept[0] == {1: ("ended", "white", "ended-white"), 2: open_game, 3: cut}
    assert kept[1] == {2: open_game, 3: cut, 4: later}
    assert kept[2] == {1: ("ended", "black", "ended-black"), 2: open_game, 3: cut, 4: later}
    assert kept[3] == {1: ("ended", "white", "ended-white"), 2: open_game, 3: cut, 4: ("later", "black", "later-black")}
    assert kept[4] == {3: cut}
    assert reads == [0, 1, 2, 4]  # a batch of live feeds only reads no expired context
    assert len(state.live.batches(spark)) == 2
    got = {(r.feed_id, r.seq): (r.game_id, r.player) for r in FS.read_raw_data(spark, scratch).collect()}
    assert got == {(r["feed_id"], r["seq"]): (r["game_id"], r["player"]) for r in B.enrich(rows)}


def test_each_bucket_of_expired_feeds_is_one_file(spark, scratch):
    start = datetime(2026, 1, 1)
    feeds = spark.createDataFrame([(k, 1, None, 1, start + timedelta(days=9 * (k == 0))) for k in range(2000)], FEED_STATE_SCHEMA)
    state = FeedState(scratch)
    state.store(feeds.repartition(4), 0)
    expired = spark.read.parquet(state.expired)
    assert expired.count() == 1999
    assert len(expired.inputFiles()) == expired.select("bucket").distinct().count()


def test_followed_captures_equal_the_batch_statistics(spark, odd, scratch):
    main(["follow", "--captures", f"{odd}/landed_captures.parque[t]", "--out", f"{scratch}/live", "--once"])
    moves = {r.game_id: r.total_moves for r in spark.read.parquet(f"{scratch}/live/game_stats").collect()}
    assert moves == {r.game_id: r.total_moves for r in streams.follow_landed_captures(spark, odd).collect()}
    whole = catalog.capture_game_summary(spark, odd).collect()
    assert whole and {r.game_id: r.total_moves for r in whole}.items() <= moves.items()


def test_streams_of_empty_tables_are_empty(spark, small, tmp_path):
    for name in ("feed_messages", "landed_captures"):
        os.makedirs(tmp_path / f"{name}.parquet")
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
    for query in (streams.expire_feed_state, streams.follow_landed_captures, streams.incremental_game_archive, streams.stream_game_summary):
        assert query(spark, str(tmp_path)).count() == 0
