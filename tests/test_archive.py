"""Per-game archive: keys, grouping in arrival order, bucketed storage, merges."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import functions as F

import bruteforce as B
from conftest import envelope
from gambit.operators import archive as A
from gambit.streaming import archive_stream as AS


def _brute_archive(rows):
    games = {}
    for feed_id, seq, ts, value in B.distinct_positions(rows):
        obj = B._is_json_object(value)
        if obj is None:
            continue
        key = None
        for k in ("game_id", "id"):
            v = obj.get(k)
            if isinstance(v, str) and v != "":
                key = v
                break
        if key is not None:
            games.setdefault(key, []).append(value)
    return games


def test_archive_key_rules(spark):
    lines = ['{"game_id":"","id":"b"}', '{"game_id":"a","id":"b"}', '{"id":""}', '{"fen":"f","lm":"x"}', '{"id":5}']
    got = {r.seq: r.game_id for r in A.archive_key(envelope(spark, lines)).collect()}
    assert got == {1: "b", 2: "a"}


def test_archive_round_trip_matches_walk(spark, odd, scratch):
    env = spark.read.parquet(f"{odd}/feed_messages.parquet")
    A.append_to_archive(A.keyed_messages(env), f"{scratch}/archive", buckets=8)
    got = {r.game_id: list(r.records) for r in A.archive_games(A.read_archive(spark, f"{scratch}/archive")).collect()}
    assert got == _brute_archive([tuple(r) for r in env.collect()])
    some = sorted(got)[:2]
    picked = A.read_archive(spark, f"{scratch}/archive", some, buckets=8)
    assert {r.game_id for r in picked.collect()} == set(some)


def test_appending_twice_keeps_one_copy_per_position(spark, scratch):
    env = envelope(spark, ['{"id":"g"}', '{"game_id":"g","t":"chat"}'])
    A.append_to_archive(A.keyed_messages(env), f"{scratch}/a")
    A.append_to_archive(A.keyed_messages(env), f"{scratch}/a")
    got = A.archive_games(A.read_archive(spark, f"{scratch}/a")).collect()
    assert [(r.game_id, r.n_records) for r in got] == [("g", 2)]


def test_full_archive_attributes_moves(spark):
    from golden import GOLDEN_FEED

    got = {r.game_id: r.n_records for r in A.archive_games(A.full_game_keys(envelope(spark, GOLDEN_FEED))).collect()}
    assert got == {"gameA001": 5, "gameB002": 4, "gameC003": 1, "gameD004": 4}
    plain = {r.game_id: r.n_records for r in A.archive_games(A.keyed_messages(envelope(spark, GOLDEN_FEED))).collect()}
    assert plain == {"gameA001": 2, "gameB002": 2, "gameC003": 1, "gameD004": 2}


def test_export_documents_and_files(spark, scratch):
    env = envelope(spark, ['{"id":"g1"}', '{"id":"g1","status":{"name":"mate"}}', '{"id":"g2"}'])
    docs = A.game_documents(A.archive_games(A.keyed_messages(env)))
    got = {r.game_id: json.loads(r.document) for r in docs.collect()}
    assert got == {"g1": [{"id": "g1"}, {"id": "g1", "status": {"name": "mate"}}], "g2": [{"id": "g2"}]}


def test_a_file_for_each_game_replaced_only_when_it_changes(spark, scratch):
    def documents(*lines):
        return A.game_documents(A.archive_games(A.keyed_messages(envelope(spark, lines))))

    folder = Path(scratch) / "games"
    games = ['{"id":"g1"}', '{"id":"G1"}', '{"id":"a/b é"}']
    assert A.export_game_files(documents(*games), str(folder)).where("written").count() == 3
    names = {p.name: json.loads(p.read_text("utf-8")) for p in folder.glob("*.json")}
    assert names == {"g1.json": [{"id": "g1"}], "G1.json": [{"id": "G1"}], "a%2Fb%20%C3%A9.json": [{"id": "a/b é"}]}
    again = A.export_game_files(documents('{"id":"g1"}', '{"id":"G1","n":1}', '{"id":"new"}'), f"file://{folder}")
    assert {r.game_id: r.written for r in again.collect()} == {"g1": False, "G1": True, "new": True}
    assert len(list(folder.glob("*.json"))) == 4 and json.loads((folder / "G1.json").read_text()) == [{"id": "G1", "n": 1}]


def test_incremental_merge_equals_whole_and_is_idempotent(spark, odd, scratch):
    env = spark.read.parquet(f"{odd}/feed_messages.parquet")
    whole = {r.game_id: list(r.records) for r in A.archive_games(A.keyed_messages(env)).collect()}
    parts = [env.where(F.col("feed_id") % 3 == i) for i in range(3)]
    path = f"{scratch}/per_game"
    # Applying the last batch again changes nothing.
    for part in [*parts, parts[-1]]:
        AS.merge_into_archive(A.keyed_messages(part), path, buckets=8)
    got = {r.game_id: list(r.records) for r in AS.archive_rows(AS.read_archive(spark, path)).collect()}
    assert got == whole


def test_a_merge_replaces_only_the_buckets_of_its_games(spark, scratch):
    path = f"{scratch}/per_game"
    AS.merge_into_archive(A.keyed_messages(envelope(spark, [f'{{"id":"g{i}"}}' for i in range(20)])), path, buckets=8)
    before = set(AS.read_archive(spark, path).inputFiles())
    AS.merge_into_archive(A.keyed_messages(envelope(spark, ['{"id":"g3"}'], feed_id=2)), path, buckets=8)
    after = AS.read_archive(spark, path)
    assert {r.game_id: r.n_records for r in AS.archive_rows(after).collect()} == {f"g{i}": 1 + (i == 3) for i in range(20)}
    assert len({f.split("/")[-2] for f in set(after.inputFiles()) - before}) == 1
