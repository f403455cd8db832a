"""Exports read back exactly: CSV sheets equal the sheet job, and every stored row
of a player is in that player's one JSON document or in the file beside it."""

import collections
import decimal
import json
import os

from gridiron import jobs
from gridiron.plans import export


def test_csv_export_round_trip(spark, odd):
    sheet = sorted((tuple(r) for r in jobs.position_season_sheet(spark, odd).collect()), key=repr)
    back = sorted((tuple(r) for r in jobs.csv_export(spark, odd).collect()), key=repr)
    assert back == sheet


def test_blank_and_null_positions_stay_apart(spark, tmp_path):
    rows = [("p1", 2024, "", "L", "F", "DEN", decimal.Decimal("1.50"), "1.5"), ("p2", 2024, None, "", None, " D ", None, ""),
            ("p3", 2024, "a/b", "L", "F", "DEN", decimal.Decimal("0.00"), None)]
    sheet = spark.createDataFrame(rows, "pid string, season int, pos string, ln string, fn string, team string, "
                                        "total decimal(12,2), scores string")
    export.write_sheets_csv(sheet, str(tmp_path / "sheets"))
    assert sorted(map(tuple, export.read_sheets_csv(spark, str(tmp_path / "sheets")).collect())) == rows


def test_every_stored_row_is_in_a_document_or_beside_it(spark, odd, tmp_path):
    path = str(tmp_path / "players")
    players = {r.pid: r for r in spark.read.parquet(os.path.join(odd, "players.parquet")).collect()}
    docs = [json.loads(r.json) for r in jobs.player_json_export(spark, odd, path).collect()]
    assert sorted(d["pid"] for d in docs) == sorted(players)
    assert all((d["fn"], d["curr_team"]) == (players[d["pid"]].fn, players[d["pid"]].team) for d in docs)
    n_beside = 0
    for name, part in (("game_logs", "gamelogs"), ("fantasy_logs", "fantasy")):
        def row(pid, season, cells):
            return pid, season, tuple(sorted((k, v) for k, v in cells.items() if v is not None))

        found, games = collections.Counter(), set()
        for doc in docs:
            for season in doc["seasons"] or []:
                for game in season[part] or []:
                    found[row(doc["pid"], season["year"], game["cells"])] += game["copies"]
                    assert (key := (doc["pid"], season["year"], game["game_num"])) not in games
                    games.add(key)
        beside = [json.loads(r.value) for r in spark.read.text(f"{path}/other_rows/table={name}").collect()]
        drop = ("pid", "season", "fn", "ln", "copies")
        for r in beside:
            found[row(r["pid"], r["season"], {k: v for k, v in r.items() if k not in drop})] += r["copies"]
        want = collections.Counter(
            row(r.pid, r.season, {k: v for k, v in r.asDict().items() if k not in drop})
            for r in spark.read.parquet(os.path.join(odd, f"{name}.parquet")).collect() if r.pid in players)
        assert found == want
        n_beside += len(beside)
    assert n_beside
