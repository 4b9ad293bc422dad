"""History across sources and statistics kept current from partials."""

from __future__ import annotations

from pyspark.sql import functions as F

from gambit.operators import feed as FD
from gambit.operators import history as H
from gambit.operators import partials as P
from gambit.operators import stats as S
from gambit.operators import summary as SU
from gambit.plans import jobs as J


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9)


def test_partials_in_batches_equal_whole(spark, odd):
    history = spark.read.parquet(f"{odd}/report_history.parquet")
    env = spark.read.parquet(f"{odd}/feed_messages.parquet")
    whole = H.append_history(H.report_as_raw_data(history), FD.enrich_feed(env))
    want = {r.player: r for r in S.player_stats(whole).collect()}
    partials = H.player_partials(H.report_as_raw_data(history))
    for i in range(3):
        batch = FD.enrich_feed(env.where(F.col("feed_id") % 3 == i))
        partials = H.merge_partials(partials, H.player_partials(batch))
    got = {r.player: r for r in H.player_stats_from_partials(partials).collect()}
    assert set(got) == set(want)
    for p, w in want.items():
        g = got[p]
        assert (g.num_games, g.total_moves, g.wins) == (w.num_games, w.total_moves, w.wins)
        assert _close(g.avg_wc, w.avg_wc) and _close(g.avg_bc, w.avg_bc)


def test_game_partials_give_summary(spark, odd):
    raw = FD.enrich_feed(spark.read.parquet(f"{odd}/feed_messages.parquet"))
    games = P.merge_game_partials(*[P.game_partials(raw.where(F.col("feed_id") % 2 == i)) for i in range(2)])
    seats = P.merge_seat_partials(*[P.seat_partials(raw.where(F.col("feed_id") % 2 == i)) for i in range(2)])
    got = sorted((tuple(r) for r in P.summary_from_partials(games, seats).collect()), key=repr)
    assert got == sorted((tuple(r) for r in SU.feed_game_summary(raw).collect()), key=repr)


def test_refresh_is_idempotent_per_batch(spark, odd, scratch):
    raw = FD.enrich_feed(spark.read.parquet(f"{odd}/feed_messages.parquet"))
    J.refresh_report_tables(raw, scratch, 1)
    out = J.refresh_report_tables(raw, scratch, 1)
    assert out["raw_data"].count() == raw.count()
    assert sorted(map(tuple, out["game_stats"].collect()), key=repr) == sorted(map(tuple, S.game_stats(raw).collect()), key=repr)


def test_append_history_keeps_everything(spark, odd):
    history = spark.read.parquet(f"{odd}/report_history.parquet")
    raw = FD.enrich_feed(spark.read.parquet(f"{odd}/feed_messages.parquet"))
    both = J.stored_history(history, raw)
    assert both.count() == history.count() + raw.count()
    assert both.where(F.col("feed_id") == 0).count() == history.count()
