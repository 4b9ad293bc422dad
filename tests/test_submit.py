"""The submitted jobs, called as spark-submit would call them."""

from __future__ import annotations

from gambit import catalog
from gambit.submit import main


def test_report_shows_and_writes(spark, small, scratch, capsys):
    main(["report", "--exports", f"{small}/game_exports.parquet", "--out", f"{scratch}/report"])
    assert "root" in capsys.readouterr().out
    counted = spark.read.json(f"{scratch}/report/games_by_status")
    assert counted.groupBy().sum("nb_games").first()[0] == spark.read.parquet(f"{small}/game_exports.parquet").count()


def test_refresh_equals_the_batch_statistics(spark, small, scratch):
    main(["refresh", "--feed", f"{small}/feed_messages.parque[t]", "--out", f"{scratch}/live", "--once"])
    live = spark.read.parquet(f"{scratch}/live/player_stats")
    assert live.count() == catalog.player_stats(spark, small).count() > 0
