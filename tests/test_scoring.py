"""Hand-worked scoring cases on small made-up rows, and properties that tie
the per-game, per-season and per-lineup results together."""

from decimal import Decimal

import pytest

from gridiron import jobs
from gridiron.schemas import GAMELOG_COLUMNS, PLAYER_COLUMNS
from pagekit import write_tables

PLAYERS_DDL = ", ".join(f"{c} string" for c in PLAYER_COLUMNS)
GAMELOG_DDL = ", ".join(f"{c} string" for c in GAMELOG_COLUMNS)
BOX_DDL = ("pid string, season int, game_num int, pass_cmp int, pass_yds int, pass_td int, "
           "pass_int int, rush_att int, rush_yds int, rush_td int, rec int, rec_yds int, rec_td int, "
           "fumbles_lost int")


def game(pid, game_num, week="1", season="2023", **stats):
    base = dict.fromkeys(GAMELOG_COLUMNS)
    base.update(pid=pid, fn="F", ln="L", season=season, ranker=game_num, game_date="2023-09-10",
                game_num=game_num, week_num=week, age="25.100", team="DEN", game_location="",
                opp="KAN", game_result="W 1-0", gs="*")
    base.update(stats)
    return tuple(base[c] for c in GAMELOG_COLUMNS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # Players, games, box scores, lineups and defenses below are made up for the test.
    players = [("te", "T", "E", "TE", "DEN", "25", "u1"), ("wr", "W", "R", "WR", "DEN", "25", "u2")]
    logs = [
        game("te", "1", rec="5", rec_yds="60", rec_td="1", targets="7"),
        game("wr", "1", rec="5", rec_yds="60", rec_td="1"),
        game("wr", "1", rec="5", rec_yds="60", rec_td="1"),          # exact repeat: counts once
        game("wr", "2", week="3", rush_att="", rush_yds="-7", rush_td='"', fumbles="1", fumbles_lost="1"),
        game("wr", "3", week="17", pass_att="30", pass_yds=" 301 ", pass_td="+2", pass_int="1"),
        game("wr", "4", week="2", rec="n/a", rec_yds="10"),          # unreadable used cell
        game("wr", "5", week="4", rec_yds="99"),                     # gate rec absent: no points
        game("nobody", "1", rec="2"),                                # no players row: 1 per catch
    ]
    box = [("p", 2023, 1, 20, 300, 2, 1, 0, 50, 0, 0, 0, 0, 1),
           ("p", 2023, 2, 0, 300, 2, 1, 3, 10, 1, 2, 20, 0, None),
           ("q", 2023, 1, None, None, None, None, None, None, None, None, None, None, None)]
    lineups = [(1, "p", 2023, 1), (1, "p", 2023, 1), (1, "p", 2023, 2), (2, "zz", 2023, 1)]
    teams = [("DEN", 2023, 1, 0, 3, 1, 0, 0, 0, 0, 1, 0, 0), ("DEN", 2023, 2, 21, None, None, None,
             None, None, None, None, None, None), ("KC", 2023, 3, 35, 0, 0, 0, 0, 0, 0, 0, 0, 0),
             ("KC", 2023, 4, None, 0, 0, 0, 0, 0, 0, 0, 0, 0)]
    team_ddl = ("team string, season int, week_num int, points_allowed int, sacks int, interceptions int, "
                "fumble_recoveries int, safeties int, blocked_kicks int, extra_point_returns int, "
                "return_tds int, blocked_return_tds int, fumble_return_tds int")
    return write_tables(spark, str(tmp_path_factory.mktemp("scoring")), {
        "players": (players, PLAYERS_DDL), "game_logs": (logs, GAMELOG_DDL),
        "box_scores": (box, BOX_DDL), "lineups": (lineups, "lineup_id bigint, pid string, season int, game_num int"),
        "team_games": (teams, team_ddl)})


def test_dynasty_examples(spark, folder):
    got = {(r.pid, r.game_num): r.points for r in jobs.dynasty_game_points(spark, folder).collect()}
    assert got[("te", 1)] == Decimal("22.00")
    assert got[("wr", 1)] == Decimal("17.00")
    assert got[("wr", 2)] == Decimal("-3.70")   # -0.7 rushing, fumble -1, lost -2
    assert got[("wr", 3)] == Decimal("19.04")   # 12.04 + 8 - 1
    assert got[("wr", 5)] == Decimal("0.00")
    assert got[("nobody", 1)] == Decimal("2.00")
    assert ("wr", 4) not in got
    assert len([k for k in got if k == ("wr", 1)]) == 1


def test_category_jobs(spark, folder):
    rush = {(r.pid, r.game_num): r.rush_pts for r in jobs.rushing_points(spark, folder).collect()}
    assert rush[("wr", 2)] == Decimal("-0.70") and rush[("te", 1)] == Decimal("0.00")
    rec = {(r.pid, r.game_num): r.rec_pts for r in jobs.receiving_points(spark, folder).collect()}
    assert rec[("te", 1)] == Decimal("22.00") and ("wr", 4) not in rec
    misc = {(r.pid, r.game_num): r.misc_pts for r in jobs.misc_points(spark, folder).collect()}
    assert misc[("wr", 2)] == Decimal("-3.00")
    # passing does not use the unreadable receiving cell, so that row still scores there
    passing = {(r.pid, r.game_num): r.pass_pts for r in jobs.passing_points(spark, folder).collect()}
    assert passing[("wr", 3)] == Decimal("19.04") and passing[("wr", 4)] == Decimal("0.00")


def test_season_points_sum_game_points(spark, folder):
    games = jobs.dynasty_game_points(spark, folder).collect()
    seasons = {(r.pid, r.season): (r.games, r.points) for r in jobs.season_points(spark, folder).collect()}
    for key, (n, pts) in seasons.items():
        mine = [g.points for g in games if (g.pid, g.season) == key]
        assert n == len(mine) and pts == sum(mine)


def test_weekly_pivot_total_exceeds_visible_weeks(spark, folder):
    (wr,) = [r for r in jobs.weekly_points_pivot(spark, folder).collect() if r.fn == "W"]
    assert wr.week_1 == Decimal("17.00") and wr.week_3 == Decimal("-3.70")
    assert wr.week_4 == Decimal("0.00") and wr.week_16 == Decimal("0.00")
    assert wr.total == Decimal("32.34")   # includes week 17


def test_position_sheet_orders_scores(spark, folder):
    (wr,) = [r for r in jobs.position_season_sheet(spark, folder).collect() if r.pid == "wr"]
    assert wr.scores == "17.00,-3.70,0.00,19.04"


def test_fanduel_and_lineups(spark, folder):
    pts = [(r.pid, r.game_num, r.points) for r in jobs.fanduel_player_points(spark, folder).collect()]
    assert ("p", 1, Decimal("17.00")) in pts      # 12 + 8 - 1 - 2, rushing gate closed
    assert ("p", 2, Decimal("10.00")) in pts      # passing gate closed; 7 rushing, 3 receiving
    assert ("q", 1, Decimal("0.00")) in pts
    lineups = {r.lineup_id: (r.picks, r.points) for r in jobs.lineup_total(spark, folder).collect()}
    assert lineups[1] == (3, Decimal("44.00"))  # a repeated pick counts twice
    assert lineups[2] == (1, Decimal("0.00"))


def test_defense_ladder(spark, folder):
    got = sorted((r.team, r.week_num, r.points) for r in jobs.defense_points(spark, folder).collect())
    assert got == [("DEN", 1, Decimal("21.00")), ("DEN", 2, Decimal("0.00")),
                   ("KC", 3, Decimal("-4.00")), ("KC", 4, Decimal("0.00"))]
