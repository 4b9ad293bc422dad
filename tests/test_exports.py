"""Exported game records: inferred scan, status report and move averages."""

from __future__ import annotations

import json

from gambit.operators import exports as X
from gambit.plans import jobs as J
from gambit.sources import exports as XS


def _records(spark, folder, lines):
    exports = spark.createDataFrame(list(enumerate(lines)), "export_id bigint, line string")
    XS.land_export_lines(exports, folder)
    return XS.read_landed_exports(spark, folder)


def test_move_averages(spark, scratch):
    # Made-up records for the test.
    lines = [
        '{"id":"a","moves":"e4 e5 Nf3"}', '{"id":"b","moves":"e4"}', '{"id":"c","moves":""}',
        '{"id":"d","moves":null}', '{"id":"e"}', '{"id":"f","moves":"e4\\tc5"}',
    ]
    records = X.export_fields(_records(spark, scratch, lines))
    flags = {r.export_id: r.nb_moves for r in X.has_space_flag(records).collect()}
    assert flags == {0: 1, 1: 0, 2: 0, 3: None, 4: None, 5: 0}
    assert X.avg_moves(records).first()[0] == 0.25
    assert X.avg_move_count(records).first()[0] == 6 / 4


def test_status_as_text_and_report_folders(spark, scratch):
    lines = ['{"id":"a","status":"mate"}', '{"id":"b","status":{"id":30,"name":"mate"}}', '{"id":"c"}', '{"id":"a","status":"mate"}']
    exports = spark.createDataFrame(list(enumerate(lines)), "export_id bigint, line string")
    out = J.batch_status_report(exports, f"{scratch}/out", f"{scratch}/landed", show=False)
    got = {r.status: r.nb_games for r in out["games_by_status"].collect()}
    assert got == {"mate": 2, '{"id":30,"name":"mate"}': 1, None: 1}
    assert "avg_moves" not in out


def test_scan_matches_parsed_lines(spark, odd, scratch):
    exports = spark.read.parquet(f"{odd}/game_exports.parquet")
    XS.land_export_lines(exports, scratch)
    records = {r.export_id: r for r in X.export_fields(XS.read_landed_exports(spark, scratch)).collect()}
    for row in exports.collect():
        obj = json.loads(row.line)
        got = records[row.export_id]
        assert got.id == obj.get("id")
        moves = obj.get("moves")
        assert got.moves == moves
        status = obj.get("status")
        if isinstance(status, dict):
            assert json.loads(got.status) == status
        else:
            assert got.status == status
        white = (obj.get("players") or {}).get("white") or {}
        assert got.white_name == (white.get("user") or {}).get("name")
