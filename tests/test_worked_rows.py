"""Jobs on a few rows made up for the test, with results worked out by hand."""

from decimal import Decimal

import pytest

from gridiron import jobs
from gridiron.schemas import FANTASY_COLUMNS, GAMELOG_COLUMNS
from gridiron.sources import rank_sheets


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Stored tables of three players and six game rows."""
    folder = tmp_path_factory.mktemp("tables")

    def store(name, columns, rows):
        schema = ", ".join(f"{c} string" for c in columns)
        spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema).write.parquet(
            f"{folder}/{name}.parquet")

    store("players", ["pid", "fn", "ln", "pos", "team", "age", "url"], [
        {"pid": "te", "fn": "Ann", "ln": "Lee", "pos": "TE", "url": "u1"},
        {"pid": "wr", "fn": "Bo", "ln": "Ray", "pos": "WR", "url": "u2"},
        {"pid": "qb", "fn": "Cy", "ln": "O'Dea", "pos": "QB", "url": "u3"}])
    catch = {"season": "2022", "game_num": "1", "week_num": "1", "age": "25.100", "team": "KC",
             "rec": "5", "rec_yds": "60", "rec_td": "1", "targets": " 7 ", "game_date": "2022-09-30"}
    throw = {"pid": "qb", "fn": "Cy", "ln": "O'Dea", "season": "2022", "game_num": "1", "week_num": "4", "age": "30",
             "team": "DEN", "pass_att": "30", "pass_cmp": "20", "pass_yds": "250", "pass_td": "2", "pass_int": '"',
             "fumbles": "1", "offense": "60", "off_pct": "95%", "game_date": "2022-10-01"}
    store("game_logs", GAMELOG_COLUMNS, [
        catch | {"pid": "te", "fn": "Ann", "ln": "Lee"}, catch | {"pid": "wr", "fn": "Bo", "ln": "Ray"},
        throw, throw,
        throw | {"game_num": "2", "week_num": "", "team": "KAN", "game_date": "2023-01-15"},
        throw | {"game_num": "3", "pass_yds": "99999999999", "team": " ", "game_date": "2023-02-30"}])
    store("fantasy_logs", FANTASY_COLUMNS, [
        {"pid": "te", "season": "2022", "game_num": "1", "rec": "5"}, {"pid": "wr", "season": "2022", "game_num": "1"},
        {"pid": "qb", "season": "2022", "game_num": "3"}, {"pid": "nobody", "season": "2022", "game_num": "1"}])
    store("rank_sheets", ["sheet", *rank_sheets.SHEET_COLUMNS], [
        {"sheet": "s", "rk": "RK", "player_name": "PLAYER NAME"},
        {"sheet": "s", "rk": "7", "player_name": "Amon-Ra St. Brown", "team": "GB", "pos": "WR12"},
        {"sheet": "s", "rk": "n/a", "player_name": "Pelé", "team": "FA", "pos": "DST3"}])
    spark.createDataFrame([("te", 2022, 1, None, 60), ("x", 2022, 1, 3, None)],
                          "pid string, season int, game_num int, pass_cmp int, rec_yds int").write.parquet(
        f"{folder}/box_scores.parquet")
    return str(folder)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_rank_sheet_scan(spark, folder):
    assert rows(jobs.rank_sheet_scan(spark, folder)) == sorted([
        ("s", 7, "Amon-Ra", "St.", "WR", "GNB", "Amon-Ra St. Brown", "WR12"),
        ("s", None, "Pelé", None, "DS", "FA", "Pelé", "DST3")], key=repr)


def test_split_names(spark, folder):
    assert rows(jobs.split_names(spark, folder)) == sorted([
        ("s", "7", "Amon-Ra St. Brown", "Amon-Ra", "St.", "St. Brown"), ("s", "n/a", "Pelé", "Pelé", None, None)], key=repr)


def test_rank_sheet_files(spark, tmp_path):
    (tmp_path / "ranks_2024.csv").write_text('RK,PLAYER NAME,TEAM,POS,SOS,PLAYOFFS,ECR\n1,"Lee, Ann",KC,TE1,3,,+2\n')
    read = rank_sheets.read_rank_sheet_csv(spark, str(tmp_path))
    assert rows(rank_sheets.body_rows(read).select("sheet", "rk", "player_name", "ecr_vs_adp")) == [
        ("ranks_2024.csv", "1", "Lee, Ann", "+2")]


def test_player_dim_scan(spark, folder):
    assert rows(jobs.player_dim_scan(spark, folder)) == [("qb", "u3"), ("te", "u1"), ("wr", "u2")]


def test_clean_cells(spark, folder):
    got = jobs.clean_cells(spark, folder).collect()
    assert len(got) == 6
    assert {(r.pid, r.pass_int, r.targets) for r in got} == {("te", None, " 7 "), ("wr", None, " 7 "), ("qb", "0", None)}


def test_attach_identity(spark, folder):
    assert rows(jobs.attach_identity(spark, folder)) == sorted([
        ("te", "Ann", "Lee", 2022, 1, None, 60), ("x", None, None, 2022, 1, 3, None)], key=repr)


def test_season_of_date(spark, folder):
    assert rows(jobs.season_of_date(spark, folder)) == [("2022-09-30", 2021), ("2022-10-01", 2022), ("2023-01-15", 2022)]


def test_season_teams(spark, folder):
    assert rows(jobs.season_teams(spark, folder)) == [("qb", 2022, ["DEN", "KAN"]), ("te", 2022, ["KC"]), ("wr", 2022, ["KC"])]


def test_qb_game_report(spark, folder):
    line = ("Cy", "O'Dea", 2022, "DEN", 4, Decimal("30.000"), 20, 30, 250, 2, 0, 0, 0, 0, 1, 0, 60, Decimal("95.000"))
    catch = (2022, "KC", 1, Decimal("25.100"), *[0] * 8, 0, 0, 0, Decimal("0.000"))
    assert rows(jobs.qb_game_report(spark, folder)) == [("Ann", "Lee", *catch), ("Bo", "Ray", *catch), line, line]


def test_flex_game_report(spark, folder):
    line = ("Cy", "O'Dea", 2022, "DEN", 4, Decimal("30.000"), *[0] * 7, 1, 0, 60, Decimal("95.000"))
    catch = (2022, "KC", 1, Decimal("25.100"), 0, 0, 0, 7, 5, 60, 1, 0, 0, 0, Decimal("0.000"))
    assert rows(jobs.flex_game_report(spark, folder)) == [("Ann", "Lee", *catch), ("Bo", "Ray", *catch), line, line]


def test_fill_dynasty_points(spark, folder):
    got = jobs.fill_dynasty_points(spark, folder).select("pid", "rec", "dynasty_points")
    assert rows(got) == [("nobody", None, None), ("qb", None, None), ("te", "5", "22.00"), ("wr", None, "17.00")]


def test_counts_beyond_an_int_are_rejected(spark, folder):
    assert [tuple(r)[:6] for r in jobs.stat_rejects(spark, folder).collect()] == [
        ("dynasty_game_points", "qb", "2022", "3", "pass_yds", "99999999999")]
    assert rows(jobs.season_points(spark, folder).filter("pid = 'qb'")) == [("qb", 2022, 2, Decimal("34.00"))]
