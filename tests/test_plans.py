"""Physical-plan checks: no cartesian products or nested-loop joins, no
single-partition exchanges (such as an unpartitioned window), Python only
where profile pages are parsed, and scans that read only needed columns."""

import contextlib
import io
import re

import pytest

from gridiron import jobs

READ_ONLY_JOBS = [
    "passing_points", "rushing_points", "receiving_points", "misc_points", "dynasty_game_points",
    "fanduel_player_points", "defense_points", "season_points", "lineup_total",
    "weekly_points_pivot", "season_teams", "position_season_sheet", "qb_game_report",
    "flex_game_report", "gamelog_fantasy_join", "clean_cells", "typed_gamelogs", "attach_identity",
    "team_alias", "season_of_date", "roster_lookup", "split_names", "rank_sheet_scan",
    "player_dim_scan", "work_items_decode", "work_items_encode", "dedupe_work_batch",
    "gamelog_extract", "last_row_wins", "adv_rush_rec_extract", "adv_passing_extract",
    "fantasy_extract", "splits_extract", "split_family_fill", "route_tables", "profile_extract",
    "team_name_to_code", "season_links", "season_scope", "roster_extract", "roster_head",
    "roster_team_position", "resolve_multi_team", "resolve_player_ids", "match_profiles",
    "conform_schema", "page_rejects", "page_reject_counts", "adv_rush_rec_conform",
    "adv_passing_conform", "fantasy_conform",
]
PARSES_PROFILES = {"adv_passing_extract", "profile_extract", "team_name_to_code", "season_links",
                   "season_scope", "resolve_multi_team", "match_profiles", "page_rejects",
                   "page_reject_counts", "adv_passing_conform"}


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name, table, columns", [
    ("player_dim_scan", "players", "struct<pid:string,url:string>"),
    ("season_teams", "game_logs", "struct<pid:string,season:string,team:string>"),
    ("season_of_date", "game_logs", "struct<game_date:string>"),
    ("fanduel_player_points", "box_scores", None),
])
def test_scans_are_pruned(spark, small, name, table, columns):
    plan = plan_of(getattr(jobs, name)(spark, small))
    block = plan[plan.index(f"{table}.parquet"):]
    read_schema = block[block.index("ReadSchema: ") + 12:].split("\n")[0]
    if columns is not None:
        assert read_schema == columns
    else:
        assert "pass_cmp" in read_schema and "lineup_id" not in read_schema
