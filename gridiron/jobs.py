"""Named jobs: each reads the stored tables under ``folder`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Every job reads the
whole tables it needs; parameters (season, dates, limits, rules) have the
defaults documented on each function.
"""

from __future__ import annotations

import logging
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.functions.dates import parse_date, season_of_date as season_of
from gridiron.functions.teams import canonical_team
from gridiron.operators import aggregates, conform, identity, projections, reports, scoring
from gridiron.plans import export, ingest, warehouse
from gridiron.schemas import (ADV_PASSING_COLUMNS, ADV_RUSH_REC_COLUMNS, FANTASY_COLUMNS,
                              GAMELOG_COLUMNS, PLAYER_COLUMNS)
from gridiron.streaming import queue as stream_queue
from gridiron.session import run_folder
from gridiron.operators import extract
from gridiron.sources import profiles, queue, rank_sheets, rosters
from gridiron.sources.page_store import PageStore
from gridiron.sources.pages import SITE
from gridiron.sources.tables import player_dim_scan as dim_scan
from gridiron.sources.tables import read_table

log = logging.getLogger(__name__)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# ---------------------------------------------------------------- scoring

def dynasty_game_points(spark: SparkSession, folder: str) -> DataFrame:
    """Dynasty points of every distinct game-log row that has readable stats."""
    scored = scoring.scored_games(_t(spark, folder, "game_logs"), _t(spark, folder, "players"))
    return scored.select("pid", "season", "game_num", "week_num", "points")


def passing_points(spark: SparkSession, folder: str) -> DataFrame:
    """Dynasty passing points per distinct game-log row."""
    return scoring.category_points(_t(spark, folder, "game_logs"), None, "pass")


def rushing_points(spark: SparkSession, folder: str) -> DataFrame:
    """Dynasty rushing points per distinct game-log row."""
    return scoring.category_points(_t(spark, folder, "game_logs"), None, "rush")


def receiving_points(spark: SparkSession, folder: str) -> DataFrame:
    """Dynasty receiving points per distinct game-log row, tight ends at two per catch."""
    return scoring.category_points(_t(spark, folder, "game_logs"),
                                   _t(spark, folder, "players"), "rec")


def misc_points(spark: SparkSession, folder: str) -> DataFrame:
    """Dynasty fumble, conversion and return points per distinct game-log row."""
    return scoring.category_points(_t(spark, folder, "game_logs"), None, "misc")


def season_points(spark: SparkSession, folder: str) -> DataFrame:
    """Games and dynasty points per player and season."""
    return aggregates.season_points(dynasty_game_points(spark, folder))


def fanduel_player_points(spark: SparkSession, folder: str) -> DataFrame:
    """FanDuel points of every box-score line."""
    return scoring.box_score_points(_t(spark, folder, "box_scores"))


def points_allowed(spark: SparkSession, folder: str) -> DataFrame:
    """Dynasty points that each defense allows each position per game, and its rank in the season."""
    players = _t(spark, folder, "players")
    return aggregates.points_allowed(scoring.scored_games(_t(spark, folder, "game_logs"), players, carry=("opp",)), players)


def season_projections(spark: SparkSession, folder: str, season: int = 2024) -> DataFrame:
    """Dynasty points per game that each player is projected to score in ``season``.

    Where that season has been played, the projection's error is logged beside that of
    each player's last average.
    """
    points = season_points(spark, folder)
    projected = projections.season_projections(points, season)
    error = projections.errors(projected, points, season, "projected_points", "last_average").first()
    if error.players:
        log.info("Projected %s for %d players: off by %.2f points a game; their last averages are off by %.2f",
                 season, error.players, error.projected_points, error.last_average)
    return projected.select("pid", F.lit(season).alias("season"), "last_season", "games", "projected_points")


def lineup_total(spark: SparkSession, folder: str) -> DataFrame:
    """Picks and FanDuel points of every lineup."""
    return aggregates.lineup_total(_t(spark, folder, "lineups"),
                                   fanduel_player_points(spark, folder))


def defense_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points of every team-defense game."""
    return scoring.defense_points(_t(spark, folder, "team_games"))


def weekly_points_pivot(spark: SparkSession, folder: str, weeks: int = aggregates.WEEKS) -> DataFrame:
    """Each stored player's season total beside weeks 1..16 of dynasty points."""
    return aggregates.weekly_points_pivot(dynasty_game_points(spark, folder),
                                          _t(spark, folder, "players"), weeks)


def season_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct teams per player and season."""
    return aggregates.season_teams(_t(spark, folder, "game_logs"))


def position_season_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Season total and ordered game scores per stored player and season."""
    return aggregates.position_season_sheet(dynasty_game_points(spark, folder),
                                            _t(spark, folder, "players"))


def player_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Games, starts, main stat totals and dynasty points per player and season."""
    players = _t(spark, folder, "players")
    scored = scoring.scored_games(_t(spark, folder, "game_logs"), players,
                                  carry=("status", "gs", *aggregates.SUMMED_STATS))
    return aggregates.player_season_summary(scored, players)


def ranked_player_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every ranked player beside the stored player and the season's dynasty points."""
    return rank_sheets.ranked_player_scores(_t(spark, folder, "rank_sheets"), _t(spark, folder, "players"),
                                            season_points(spark, folder))


def gamelog_fantasy_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored game-log row with its game's fantasy columns and the player's current team."""
    return reports.gamelog_fantasy_join(_t(spark, folder, "game_logs"), _t(spark, folder, "fantasy_logs"),
                                        _t(spark, folder, "players"))


# ---------------------------------------------------------------- stored tables

def clean_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Stored game logs with lone-double-quote cells replaced by 0."""
    return conform.clean_cells(_t(spark, folder, "game_logs"))


def typed_gamelogs(spark: SparkSession, folder: str) -> DataFrame:
    """Stored game logs cast to the typed game row."""
    return conform.typed_gamelogs(_t(spark, folder, "game_logs"))


def qb_game_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterback report line of every reportable game-log row."""
    return reports.qb_game_report(_t(spark, folder, "game_logs"))


def flex_game_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flex report line of every reportable game-log row."""
    return reports.flex_game_report(_t(spark, folder, "game_logs"))


def stat_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored stat cell for which scoring or a game report leaves its row out."""
    return reports.stat_rejects(_t(spark, folder, "game_logs"))


def attach_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Box-score lines with the player's id and names in front."""
    box = _t(spark, folder, "box_scores")
    return identity.attach_identity(box, _t(spark, folder, "players"), box.columns)


def team_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Every team value used in game logs with the site's canonical code."""
    teams = _t(spark, folder, "game_logs").select("team").distinct()
    return teams.select("team", canonical_team("team").alias("code"))


def season_of_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid game date in the game logs with its football season."""
    dates = (_t(spark, folder, "game_logs").select("game_date").distinct()
             .withColumn("_d", parse_date("game_date")).filter(F.col("_d").isNotNull()))
    return dates.select("game_date", season_of("_d").alias("season"))


def roster_lookup(spark: SparkSession, folder: str, team: str | None = None,
                  season: int | None = None, keys: list[str] | None = None) -> DataFrame:
    """Look players up on team-season rosters by last name or by id.

    With ``team``, ``season`` and ``keys`` given, the keys are looked up on that
    roster. Without keys, every stored player's last name and id is looked up
    on every roster (optionally narrowed to ``team`` / ``season``).
    """
    players = _t(spark, folder, "players")
    members = identity.team_members(_t(spark, folder, "game_logs"))
    if team is not None:
        members = members.filter(F.col("team") == team)
    if season is not None:
        members = members.filter(F.col("season") == season)
    if keys is None:
        return identity.own_keys(members, players)
    if team is None or season is None:
        raise ValueError("explicit lookup keys need a team and a season")
    lookups = spark.createDataFrame([(team, season, k) for k in keys],
                                    "team string, season int, lookup_key string")
    hits = identity.roster_lookup(members.join(players.select("pid", "ln"), "pid", "left"), lookups)
    return hits.select("lookup_key", "pid", "ln").distinct()


def split_names(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking-sheet names split under the sheet and the roster rule."""
    return rank_sheets.split_names(_t(spark, folder, "rank_sheets"))


def rank_sheet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking-sheet rows as rank, names, short position and canonical team."""
    return rank_sheets.rank_sheet_scan(_t(spark, folder, "rank_sheets"))


def player_dim_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Stored player ids and profile urls."""
    return dim_scan(_t(spark, folder, "players"))


# ---------------------------------------------------------------- work queue

def work_items_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Valid queued work items."""
    return queue.work_items(_t(spark, folder, "work_queue"))


def work_items_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored player as an incremental-refresh queue message."""
    return queue.encode_items(_t(spark, folder, "players"))


def dedupe_work_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The last work item per player, treating the whole queue as one batch."""
    return queue.dedupe_work_batch(work_items_decode(spark, folder))


# ---------------------------------------------------------------- warehouse

def fill_dynasty_points(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fantasy table with dynasty points filled in and read it back."""
    filled = warehouse.fill_dynasty_points(_t(spark, folder, "fantasy_logs"),
                                           dynasty_game_points(spark, folder))
    path = run_folder(spark, "fantasy")
    warehouse.write_table(filled, path)
    return spark.read.parquet(path).select(*FANTASY_COLUMNS)


# ---------------------------------------------------------------- pages

def gamelog_extract(spark: SparkSession, folder: str) -> DataFrame:
    """One cell map per game from the latest fetch of every game-log page."""
    return extract.extract_stat_table(_t(spark, folder, "raw_pages"), "gamelog").rows


def last_row_wins(spark: SparkSession, folder: str) -> DataFrame:
    """The surviving row per game number on each game-log page."""
    return extract.last_row_wins(_t(spark, folder, "raw_pages"))


def adv_rush_rec_extract(spark: SparkSession, folder: str) -> DataFrame:
    """One advanced rushing and receiving cell map per game."""
    return extract.extract_stat_table(_t(spark, folder, "raw_pages"), "adv_rush_rec").rows


def adv_passing_extract(spark: SparkSession, folder: str) -> DataFrame:
    """One advanced passing cell map per game, for quarterbacks only."""
    raw = _t(spark, folder, "raw_pages")
    prof, _ = profiles.profile_extract(profiles.parsed_profiles(raw))
    return extract.quarterback_only(extract.extract_stat_table(raw, "adv_passing"), prof).rows


def fantasy_extract(spark: SparkSession, folder: str) -> DataFrame:
    """One fantasy cell map per game (usage, snaps and the site's point totals)."""
    return extract.extract_stat_table(_t(spark, folder, "raw_pages"), "fantasy").rows


def splits_extract(spark: SparkSession, folder: str) -> DataFrame:
    """One cell map per splits page, family and value."""
    return extract.extract_splits(_t(spark, folder, "raw_pages")).rows


def split_family_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Split rows of each family's last block with their position."""
    return extract.split_family_fill(_t(spark, folder, "raw_pages"))


def route_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Target table of every split row, League dropped."""
    routed = extract.route_tables(splits_extract(spark, folder))
    return routed.select("url", "season", "split_family", "split_value", "table_name")


def profile_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Full name, position and franchise name of every profile page with a position."""
    ok, _ = profiles.profile_extract(profiles.parsed_profiles(_t(spark, folder, "raw_pages")))
    return ok


def team_name_to_code(spark: SparkSession, folder: str) -> DataFrame:
    """Team code of every profile's franchise name."""
    return profiles.profile_teams(profile_extract(spark, folder)).select("url", "team_name", "team")


def season_links(spark: SparkSession, folder: str) -> DataFrame:
    """Per-season game-log, advanced, splits and fantasy links of every profile."""
    return profiles.season_links(profiles.parsed_profiles(_t(spark, folder, "raw_pages")))


def roster_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Players on the season roster pages."""
    return rosters.roster_extract(_t(spark, folder, "raw_pages")).rows


def roster_head(spark: SparkSession, folder: str, max_rows: int = 1000) -> DataFrame:
    """Roster rows whose page position is below ``max_rows``."""
    head = rosters.roster_head(roster_extract(spark, folder), max_rows)
    return head.select("url", "row_pos", "player_url")


def roster_team_position(spark: SparkSession, folder: str) -> DataFrame:
    """Position, franchise name and multi-team flag of every roster row."""
    return rosters.roster_team_position(_t(spark, folder, "raw_pages"))


def resolve_multi_team(spark: SparkSession, folder: str) -> DataFrame:
    """Team code of every roster row, from the profile for multi-team players."""
    return identity.resolve_multi_team(roster_team_position(spark, folder),
                                       profile_extract(spark, folder))


def resolve_player_ids(spark: SparkSession, folder: str, season: int = 2024) -> DataFrame:
    """Ids and scrape modes of one season's roster players."""
    roster = roster_extract(spark, folder).filter(F.col("season") == season)
    resolved, _ = identity.resolve_player_ids(roster, _t(spark, folder, "players"))
    return resolved


def match_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored player's profile url by candidate search, with a status."""
    return identity.match_profiles(_t(spark, folder, "players"), profile_extract(spark, folder), SITE)


def season_scope(spark: SparkSession, folder: str, as_of: str = "2024-10-15") -> DataFrame:
    """Season links each latest work item needs."""
    current = int(as_of[:4]) if int(as_of[5:7]) > 9 else int(as_of[:4]) - 1
    items = queue.latest_per(work_items_decode(spark, folder), "url")
    return identity.season_scope(items, season_links(spark, folder), current)


def pages_to_fetch(spark: SparkSession, folder: str, as_of: str = "2024-10-15") -> DataFrame:
    """Pages that queued work items need but that were never fetched or came back unusable."""
    return identity.pages_to_fetch(work_items_decode(spark, folder), season_scope(spark, folder, as_of),
                                   _t(spark, folder, "raw_pages"))


# ---------------------------------------------------------------- warehouse writes

def _season_of_as_of(as_of: str) -> int:
    year, month = int(as_of[:4]), int(as_of[5:7])
    return year if month > 9 else year - 1


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Game-log page rows in the fixed 60-column layout, owned by stored players."""
    return ingest.conform_gamelogs(_t(spark, folder, "raw_pages"), _t(spark, folder, "players")).rows


def adv_rush_rec_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Advanced rushing and receiving page rows in the fixed 39-column layout, owned by stored players."""
    return ingest.conform_stat_pages(_t(spark, folder, "raw_pages"), _t(spark, folder, "players"),
                                     "adv_rush_rec", ADV_RUSH_REC_COLUMNS).rows


def adv_passing_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterbacks' advanced passing page rows in the fixed 37-column layout, owned by stored players."""
    raw = _t(spark, folder, "raw_pages")
    prof, _ = profiles.profile_extract(profiles.parsed_profiles(raw))
    return ingest.conform_stat_pages(raw, _t(spark, folder, "players"), "adv_passing",
                                     ADV_PASSING_COLUMNS, profiles=prof).rows


def _started(spark: SparkSession, table: str | None, stored: DataFrame) -> str:
    """``table``, or a new one that holds the stored rows; it is started if it has no rows yet."""
    table = table or run_folder(spark, "table")
    if not warehouse.has_rows(spark, table):
        warehouse.write_snapshot(stored, table)
    return table


def replace_player_seasons(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Replace stored game logs of every fetched player-season; returns the table after.

    An existing ``table`` is carried on; only the new rows are written.
    """
    table = _started(spark, table, _t(spark, folder, "game_logs").select(*GAMELOG_COLUMNS))
    conformed = ingest.conform_gamelogs(_t(spark, folder, "raw_pages"), _t(spark, folder, "players"))
    return ingest.replace_seasons(spark, table, conformed, GAMELOG_COLUMNS)


def fantasy_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Fantasy page rows in the fixed 44-column fantasy layout, owned by stored players."""
    return ingest.conform_stat_pages(_t(spark, folder, "raw_pages"), _t(spark, folder, "players"),
                                     "fantasy", FANTASY_COLUMNS).rows


def replace_player_fantasy(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Replace stored fantasy rows of every player-season whose fantasy page was fetched.

    Incoming rows are the conformed fantasy rows with ``dynasty_points`` filled
    from the scored rows of the fetched game-log pages; the scope is every
    owned fantasy page's (pid, season), even one that yields no rows. Returns
    the table after the replace; an existing ``table`` is carried on.
    """
    raw, players = _t(spark, folder, "raw_pages"), _t(spark, folder, "players")
    table = _started(spark, table, _t(spark, folder, "fantasy_logs").select(*FANTASY_COLUMNS))
    fantasy = ingest.conform_stat_pages(raw, players, "fantasy", FANTASY_COLUMNS)
    logs = ingest.conform_gamelogs(raw, players)
    incoming_logs = run_folder(spark, "incoming-game-logs")
    logs.rows.write.parquet(incoming_logs)
    points = scoring.scored_games(spark.read.parquet(incoming_logs), players)
    fantasy.rows = warehouse.fill_dynasty_points(fantasy.rows, points)
    return ingest.replace_seasons(spark, table, fantasy, FANTASY_COLUMNS)


def replace_player_splits(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Load split rows of fetched splits pages into one split table; returns it.

    In an existing ``table``, the families seen for a player and season are
    replaced and all others stay.
    """
    conformed = ingest.conform_splits(_t(spark, folder, "raw_pages"), _t(spark, folder, "players"))
    columns = ["pid", "season", "split_family", "split_value", "table_name"]
    rows = conformed.rows.withColumn("season", F.col("season").cast("string")).select(*columns)
    table = table or run_folder(spark, "splits")
    warehouse.add_load(rows, rows.select(*columns[:3]), table, time.time_ns())
    return warehouse.current_rows(spark, table, columns, columns[:3]).withColumn("season", F.col("season").cast("int"))


def upsert_players(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the player dimension from the latest work items and their profiles."""
    items = queue.dedupe_work_batch(work_items_decode(spark, folder))
    prof = profiles.profile_teams(profile_extract(spark, folder))
    incoming = items.join(prof.select("url", "pos", "team"), "url", "inner").select(*PLAYER_COLUMNS)
    current = _t(spark, folder, "players").select(*PLAYER_COLUMNS)
    run = run_folder(spark, "players")
    warehouse.write_players(spark, f"{run}/players", warehouse.upsert_players(current, incoming),
                            f"{run}/stage")
    return spark.read.parquet(f"{run}/players").select(*PLAYER_COLUMNS)


def merge_player_ids(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Give players stored under several ids one id, and their stat rows with them.

    Writes ``players``, ``game_logs`` and ``fantasy_logs`` as they are afterwards into
    the new folder ``target`` and returns what became of each id.
    """
    players, game_logs, fantasy_logs = (_t(spark, folder, n) for n in ("players", "game_logs", "fantasy_logs"))
    target = target or run_folder(spark, "merged-players")
    identity.kept_player_ids(players, game_logs, fantasy_logs).write.parquet(f"{target}/player_ids")
    ids = spark.read.parquet(f"{target}/player_ids")
    players.join(ids.filter("pid != kept_pid"), "pid", "left_anti").select(*players.columns).write.parquet(
        f"{target}/players.parquet")
    for name, rows in (("game_logs", game_logs), ("fantasy_logs", fantasy_logs)):
        identity.with_kept_ids(rows, ids).write.parquet(f"{target}/{name}.parquet")
    return ids


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load players, game logs and fantasy rows into a warehouse; count what it holds."""
    tables = {name: _t(spark, folder, name) for name in ("players", "game_logs", "fantasy_logs")}
    root = run_folder(spark, "warehouse")
    warehouse.load_warehouse(spark, root, tables)
    return warehouse.warehouse_counts(spark, root, tables)


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the season sheets as CSV per season and position; read them back."""
    path = run_folder(spark, "sheets")
    export.write_sheets_csv(position_season_sheet(spark, folder), path)
    return export.read_sheets_csv(spark, path)


def player_json_export(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write one nested JSON document per stored player into the new folder ``path``; read them back.

    Stored rows that contradict the one shown for a game are written beside the documents.
    """
    players = _t(spark, folder, "players")
    splits = ingest.conform_splits(_t(spark, folder, "raw_pages"), players).rows
    path = path or run_folder(spark, "players")
    export.write_player_documents(players, _t(spark, folder, "game_logs"), _t(spark, folder, "fantasy_logs"),
                                  splits.withColumn("season", F.col("season").cast("string")), path)
    return spark.read.text(f"{path}/documents").select(
        F.get_json_object("value", "$.pid").alias("pid"), F.col("value").alias("json"))


# ---------------------------------------------------------------- queue and ingest

def ingest_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The stored games of each game table that the fetched pages would add, change, remove or leave."""
    raw, players, run = _t(spark, folder, "raw_pages"), _t(spark, folder, "players"), run_folder(spark, "ingest-preview")
    profiles.profile_extract(profiles.parsed_profiles(raw))[0].write.parquet(f"{run}/profiles")
    found = spark.read.parquet(f"{run}/profiles")
    # One table after the other, so that the pages aren't read for all at once.
    for name, which, layout in (("game_logs", "gamelog", GAMELOG_COLUMNS), ("fantasy_logs", "fantasy", FANTASY_COLUMNS),
                                ("adv_rush_rec_logs", "adv_rush_rec", ADV_RUSH_REC_COLUMNS),
                                ("adv_passing_logs", "adv_passing", ADV_PASSING_COLUMNS)):
        ingest.preview_table(raw, players, _t(spark, folder, name), which, layout, found).write.parquet(
            f"{run}/tables/table_name={name}")
    return spark.read.parquet(f"{run}/tables").select(
        "table_name", "pid", "season", "added", "changed", "removed", "unchanged")


def enqueue_work(spark: SparkSession, folder: str, season: int = 2024, queue_dir: str | None = None) -> DataFrame:
    """Queue one message per resolved roster player; read the queue folder back.

    Messages are added to those in ``queue_dir``; without it, to a new queue.
    """
    resolved = resolve_player_ids(spark, folder, season)
    messages = queue.encode_items(resolved.withColumnRenamed("player_url", "url"),
                                  F.col("full_scrape"))
    queue_dir = queue_dir or run_folder(spark, "queue")
    stream_queue.enqueue(messages, queue_dir)
    return stream_queue.read_queue_folder(spark, queue_dir)


def plan_work_queue(spark: SparkSession, folder: str, season: int = 2024,
                    max_rows: int = 1000) -> DataFrame:
    """Roster pages of a season to queued work items (ids resolved, modes chosen).

    Messages are appended to ``<run>/queue``; roster rows rejected for a bad
    age or a missing link, and urls held by several stored ids, are written
    with their reasons to ``<run>/rejects`` and not queued.
    """
    extracted = rosters.roster_extract(_t(spark, folder, "raw_pages"))
    roster = rosters.roster_head(extracted.rows.filter(F.col("season") == season), max_rows)
    resolved, id_rejects = identity.resolve_player_ids(roster, _t(spark, folder, "players"))
    roster_rejects = rosters.roster_head(
        extracted.rejects.filter(F.col("url").contains(f"/years/{season}/")), max_rows)
    run = run_folder(spark, "plan")
    warehouse.write_table(roster_rejects.unionByName(id_rejects), f"{run}/rejects")
    messages = queue.encode_items(resolved.withColumnRenamed("player_url", "url"),
                                  F.col("full_scrape"))
    stream_queue.enqueue(messages, f"{run}/queue")
    return stream_queue.read_queue_folder(spark, f"{run}/queue").select(
        "url", "pid", "full_scrape_enabled")


def drain_work(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Read the work queue as a stream to its end, decoding each message once.

    Given the ``state`` folder of an earlier run, only messages that are new since
    then are read, and the result holds those of all runs.
    """
    state = state or run_folder(spark, "drain")
    stream = stream_queue.queue_stream(spark, f"{folder}/work_queue.parquet")
    stream_queue.drain(stream, f"{state}/items", f"{state}/checkpoint")
    return spark.read.parquet(f"{state}/items").select("msg_id", "pid", "url", "full_scrape")


def _start_warehouse(spark: SparkSession, folder: str, root: str) -> None:
    ingest.start_warehouse(spark, root, {n: _t(spark, folder, n) for n in ("game_logs", "fantasy_logs", "players")})


def _warehouse_summary(spark: SparkSession, root: str) -> DataFrame:
    counts = [ingest.warehouse_rows(spark, root, name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name in ingest.TABLES if warehouse.has_rows(spark, f"{root}/{name}")]
    return reduce(DataFrame.unionByName, counts)


def ingest_player_pages(spark: SparkSession, folder: str, as_of: str = "2024-10-15",
                        root: str | None = None) -> DataFrame:
    """Batch ingest of every queued item from fetched pages into the warehouse ``root``.

    A warehouse without tables starts as the stored ones. Returns rows per table.
    """
    root = root or run_folder(spark, "warehouse")
    _start_warehouse(spark, folder, root)
    raw_pages = _t(spark, folder, "raw_pages")
    ingest.ingest_batch(spark, _t(spark, folder, "work_queue"), lambda urls: raw_pages.join(urls, "url", "left_semi"),
                        root, _season_of_as_of(as_of))
    return _warehouse_summary(spark, root)


def incremental_ingest(spark: SparkSession, folder: str, as_of: str = "2024-10-15",
                       max_files_per_trigger: int | None = None, state: str | None = None,
                       queue_path: str | None = None, page_buckets: int = 16) -> DataFrame:
    """Streaming ingest: drain the queue batch by batch into the warehouse,
    acknowledging each batch only after its writes; returns rows per table.

    ``state`` holds ``warehouse``, ``checkpoint`` and ``pages``, a store of the
    fetched pages that lets a batch read only those of its players. Given that of an earlier
    run, the ingest carries on there and handles only messages that are new.
    ``queue_path`` is the queue table, by default the stored one.
    ``max_files_per_trigger`` bounds each micro-batch to that many queue files.
    ``page_buckets`` stays the same for one ``state``; use more for more pages."""
    state = state or run_folder(spark, "stream-ingest")
    _start_warehouse(spark, folder, f"{state}/warehouse")
    store = PageStore(f"{state}/pages", page_buckets)
    store.add_new(spark, f"{folder.rstrip('/')}/raw_pages.parquet")

    def handle(messages: DataFrame, batch_id: int) -> None:
        ingest.ingest_batch(spark, messages, store.pages, f"{state}/warehouse", _season_of_as_of(as_of))

    stream = stream_queue.queue_stream(spark, queue_path or f"{folder}/work_queue.parquet", max_files_per_trigger)
    stream_queue.consume(stream, handle, f"{state}/checkpoint")
    return _warehouse_summary(spark, f"{state}/warehouse")


def page_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected page row, page and message with its reason.

    Stat pages of all kinds are also rejected where no single stored player owns them.
    """
    pages = profiles.cut_pages(_t(spark, folder, "raw_pages"))
    players = _t(spark, folder, "players")
    found, prof_rejects = profiles.profile_extract(profiles.parsed_profiles(pages))
    roster = rosters.roster_extract(pages)
    _, id_rejects = identity.resolve_player_ids(roster.rows, players)
    parts = [extract.extract_stat_table(pages, which).rejects for which in ("gamelog", "adv_rush_rec", "fantasy")]
    parts += [extract.quarterback_only(extract.extract_stat_table(pages, "adv_passing"), found).rejects,
              extract.extract_splits(pages).rejects, prof_rejects, roster.rejects, id_rejects]
    parts += [ingest.page_owners(ingest.fetched_pages(pages, kind), players)[1]
              for kind in ("gamelog", "advanced", "fantasy", "splits")]
    parts.append(queue.message_rejects(_t(spark, folder, "work_queue")))
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return out.select("source", "url", "row_pos", "msg_id", "reason")


def page_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per source, reason and season (from the page url; NULL for
    messages and profiles), to watch extraction health over time."""
    rejects = page_rejects(spark, folder)
    season = F.regexp_extract(F.col("url"), r"/(?:gamelog|fantasy|splits|years)/([0-9]{4})/", 1)
    return (rejects.groupBy("source", "reason", F.nullif(season, F.lit("")).try_cast("int").alias("season"))
            .agg(F.count(F.lit(1)).alias("rejected")))
