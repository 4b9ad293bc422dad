"""Stream jobs equal their batch forms for any split into micro-batches and
across a stop and restart from the checkpoint."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gambit.operators import archive as A
from gambit.operators import feed as FD
from gambit.operators import stats as S
from gambit.operators import summary as SU
from gambit.streaming import archive_stream as AS
from gambit.streaming import feed_stream as FS


def _split_feed(spark, folder, out, n_files):
    """Write the feed as ``n_files`` files; file k holds positions of each feed
    in the k-th seq range, so every feed arrives in seq order."""
    env = spark.read.parquet(f"{folder}/feed_messages.parquet")
    bounds = env.agg(F.max("seq")).first()[0] + 1
    step = -(-bounds // n_files)
    for k in range(n_files):
        part = env.where((F.col("seq") >= k * step) & (F.col("seq") < (k + 1) * step))
        part.coalesce(1).write.parquet(f"{out}/part={k:03d}")
    return env


def _stream(spark, path, max_files=1):
    return FS.stream_parquet(spark, path, FS.ENVELOPE_SCHEMA, max_files)


def _rows(df):
    return sorted(
        (tuple(v for k, v in r.asDict().items() if k != "timestamp") for r in df.collect()), key=repr
    )


@pytest.fixture(scope="module")
def split_input(spark, odd, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("split"))
    env = _split_feed(spark, odd, f"{out}/in", 4)
    return env, f"{out}/in"


def test_enrich_stream_resumes_halfway(spark, split_input, scratch, monkeypatch):
    env, path = split_input
    root = f"{scratch}/enrich"
    attribute = FS.attribute_batch

    def fail_third(batch, batch_id, *args):
        if batch_id == 2:
            attribute(batch, batch_id, *args)  # written, but not committed
            raise RuntimeError("stopped on purpose")
        return attribute(batch, batch_id, *args)

    monkeypatch.setattr(FS, "attribute_batch", fail_third)
    q = FS.start_enrich_stream(_stream(spark, path, max_files=1), root, available_now=True)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        q.awaitTermination()
    monkeypatch.undo()
    assert FS.read_raw_data(spark, root).count() < FD.enrich_feed(env).count()
    q = FS.start_enrich_stream(_stream(spark, path, max_files=1), root, available_now=True)
    q.awaitTermination()
    assert _rows(FS.read_raw_data(spark, root)) == _rows(FD.enrich_feed(env))


def test_rerun_of_a_batch_writes_nothing_twice(spark, split_input, scratch):
    env, path = split_input
    batch = spark.read.parquet(f"{path}/part=000")
    FS.attribute_batch(batch, 0, scratch)
    FS.attribute_batch(batch, 0, scratch)
    assert FS.read_raw_data(spark, scratch).count() == FD.enrich_feed(batch).count()


def test_statistics_resume_halfway(spark, split_input, scratch, monkeypatch):
    env, path = split_input
    publish = FS.write_table

    def fail_once(rows, table):
        if table.endswith("game_stats"):
            raise RuntimeError("stopped on purpose")
        return publish(rows, table)

    first = spark.read.parquet(f"{path}/part=000").unionByName(spark.read.parquet(f"{path}/part=001"))
    FS.attribute_batch(first, 0, scratch)
    monkeypatch.setattr(FS, "write_table", fail_once)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        FS.start_refresh_stats_stream(_stream(spark, path).where("seq < 0"), scratch, available_now=True).awaitTermination()
    monkeypatch.undo()
    FS.attribute_batch(first, 0, scratch)  # its rows may have been read, so they stay as they are
    rest = env.join(first.select("feed_id", "seq").distinct(), ["feed_id", "seq"], "left_anti").select(env.columns)
    FS.attribute_batch(rest, 1, scratch)
    FS.start_refresh_stats_stream(_stream(spark, path).where("seq < 0"), scratch, available_now=True).awaitTermination()
    assert _rows(spark.read.parquet(f"{scratch}/game_stats")) == _rows(S.game_stats(FD.enrich_feed(env)))


def test_refresh_stats_stream_equals_batch(spark, split_input, scratch):
    env, path = split_input
    q = FS.start_refresh_stats_stream(_stream(spark, path), scratch, available_now=True)
    q.awaitTermination()
    got = {r.player: r for r in spark.read.parquet(f"{scratch}/player_stats").collect()}
    want = {r.player: r for r in S.player_stats(FD.enrich_feed(env)).collect()}
    assert set(got) == set(want)
    for p, w in want.items():
        g = got[p]
        assert (g.num_games, g.total_moves, g.wins) == (w.num_games, w.total_moves, w.wins)
        for c in ("avg_wc", "avg_bc"):
            assert (g[c] is None and w[c] is None) or abs(g[c] - w[c]) < 1e-9
    games = _rows(spark.read.parquet(f"{scratch}/game_stats"))
    assert games == _rows(S.game_stats(FD.enrich_feed(env)))
    cycles = spark.read.parquet(f"{scratch}/cycles").agg(F.sum("rows_added")).first()[0]
    assert cycles == FD.enrich_feed(env).count()


def test_summary_stream_equals_batch(spark, split_input, scratch):
    env, path = split_input
    q = FS.start_game_summary_stream(_stream(spark, path), scratch, available_now=True)
    q.awaitTermination()
    got = _rows(spark.read.parquet(f"{scratch}/summary"))
    assert got == _rows(SU.feed_game_summary(FD.enrich_feed(env)))


def test_archive_stream_equals_batch(spark, split_input, scratch):
    env, path = split_input
    q = AS.start_archive_stream(_stream(spark, path), scratch, available_now=True)
    q.awaitTermination()
    got = {r.game_id: list(r.records) for r in A.archive_games(spark.read.parquet(f"{scratch}/archive")).collect()}
    want = {r.game_id: list(r.records) for r in A.archive_games(A.keyed_messages(env)).collect()}
    assert got == want
