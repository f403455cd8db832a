"""From fetched pages to warehouse rows: resolve, conform, score, replace.

The ingest adds one load to every warehouse table: stat tables first, the player
dimension last. A batch that is done again adds the same rows once more as a later
load, which changes nothing.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridiron.functions.cells import int_or_null, lone_quote_to_zero, row_fingerprint
from gridiron.functions.dates import season_of_text
from gridiron.functions.teams import team_code_of_name
from gridiron.operators import extract, identity, scoring
from gridiron.operators.conform import conform_cells
from gridiron.plans import warehouse
from gridiron.schemas import (ADV_PASSING_COLUMNS, ADV_RUSH_REC_COLUMNS, FANTASY_COLUMNS, GAMELOG_COLUMNS,
                              PLAYER_COLUMNS, SPLIT_TABLE_COLUMNS)
from gridiron.session import run_folder
from gridiron.sources import profiles as profile_pages
from gridiron.sources import queue
from gridiron.sources.pages import SITE, CutPages, few_pages_at_once, kind_filter, player_url_of


@dataclass
class Conformed:
    rows: DataFrame
    scope: DataFrame
    rejects: DataFrame


def players_by_url(players: DataFrame) -> DataFrame:
    """Stored players per profile url: ``player_url, pid, fn, ln, holders``.

    ``holders`` counts the stored ids holding that url; only urls with exactly
    one holder resolve. One aggregation, so joins against it are many-to-one.
    """
    return (players.groupBy(F.col("url").alias("player_url"))
            .agg(F.count(F.lit(1)).alias("holders"),
                 F.min_by(F.struct("pid", "fn", "ln"), "pid").alias("_p"))
            .select("player_url", "holders", "_p.pid", "_p.fn", "_p.ln"))


def page_owners(pages: DataFrame, players: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pages (``url, player_url, season``) with their one stored owner, and the
    rejected pages whose player url is unknown or held by several ids."""
    owners = players_by_url(players)
    joined = pages.join(owners, "player_url", "left")
    holders = F.coalesce(F.col("holders"), F.lit(0))
    ok = joined.filter(holders == 1).select("url", "player_url", "season", "pid", "fn", "ln")
    rejects = joined.filter(holders != 1).select(
        F.lit("conform").alias("source"), "url", F.lit(None).cast("int").alias("row_pos"),
        F.when(holders == 0, F.lit("page of an unknown player url"))
        .otherwise(F.lit("page of a player url held by several ids")).alias("reason"))
    return ok, rejects


def fetched_pages(raw_pages: DataFrame | CutPages, kind: str, site: str = SITE) -> DataFrame:
    """Distinct fetched pages of ``kind`` with their player url and season."""
    pages = (raw_pages.of_kind(kind) if isinstance(raw_pages, CutPages)
             else raw_pages.filter(kind_filter(F.col("url"), kind, site)))
    return (pages.select("url").distinct()
            .select("url", player_url_of(F.col("url")).alias("player_url"),
                    season_of_text("url").alias("season")))


STAT_PAGE_KINDS = {"gamelog": "gamelog", "adv_rush_rec": "advanced", "adv_passing": "advanced",
                   "fantasy": "fantasy"}


def conform_stat_pages(raw_pages: DataFrame, players: DataFrame, which: str, layout: list[str],
                       site: str = SITE, profiles: DataFrame | None = None) -> Conformed:
    """Rows of the stat table ``which`` in a fixed ``layout``, owned by stored players.

    ``pid, fn, ln`` come from the one stored player holding the page's player
    url; pages of unknown or ambiguous urls are rejected. The scope is every
    (pid, season) of a fetched page with exactly one owner, whether or not the
    page yielded rows. Advanced passing also needs ``profiles``: only
    quarterbacks' pages count.
    """
    extracted = extract.extract_stat_table(raw_pages, which, site)
    pages = fetched_pages(raw_pages, STAT_PAGE_KINDS[which], site)
    if which == "adv_passing":
        extracted = extract.quarterback_only(extracted, profiles)
        qbs = profiles.filter(F.col("pos") == "QB").select(F.col("url").alias("player_url"))
        pages = pages.join(qbs, "player_url", "left_semi")
    owned, rejects = page_owners(pages, players)
    rows = extracted.rows.join(owned.select("url", "pid", "fn", "ln"), "url", "inner")
    conformed = conform_cells(rows.withColumn("season", F.col("season").cast("string")), layout)
    scope = owned.select("pid", F.col("season").cast("string").alias("season")).distinct()
    return Conformed(conformed, scope, rejects.unionByName(extracted.rejects))


def conform_gamelogs(raw_pages: DataFrame, players: DataFrame, site: str = SITE) -> Conformed:
    """Game-log page rows in the fixed 60-column layout, owned by stored players."""
    return conform_stat_pages(raw_pages, players, "gamelog", GAMELOG_COLUMNS, site)


SPLIT_COLUMNS = ["pid", "season", "split_family", "split_value", "table_name", "cells"]


def conform_splits(raw_pages: DataFrame, players: DataFrame, site: str = SITE) -> Conformed:
    """Routed split rows (League dropped) owned by stored players, and their scope:
    every (pid, season, split_family) seen on a fetched splits page."""
    ext = extract.extract_splits(raw_pages, site)
    routed = extract.route_tables(ext.rows)
    pages = fetched_pages(raw_pages, "splits", site)
    owned, rejects = page_owners(pages, players)
    rows = routed.join(owned.select("url", "pid"), "url", "inner").select(*SPLIT_COLUMNS)
    scope = rows.select("pid", "season", "split_family").distinct()
    return Conformed(rows, scope, rejects.unionByName(ext.rejects))


#: Columns of stored rows that aren't read from a page.
NOT_ON_PAGES = {"pid", "fn", "ln", "season", "dynasty_points"}


def preview_table(raw_pages: DataFrame, players: DataFrame, stored: DataFrame, which: str, layout: list[str],
                  profiles: DataFrame | None = None, site: str = SITE) -> DataFrame:
    """Per player-season with a fetched page: the games that loading it would add, change, remove and leave.

    Rows are equal when all cells that pages have agree; a lone double quote is a 0.
    """
    extracted = extract.extract_stat_table(raw_pages, which, site)
    if which == "adv_passing":
        extracted = extract.quarterback_only(extracted, profiles)
    owned, _ = page_owners(fetched_pages(raw_pages, STAT_PAGE_KINDS[which], site), players)
    cells = [name for name in layout if name not in NOT_ON_PAGES]
    row = row_fingerprint(*(lone_quote_to_zero(F.col(name)) for name in cells))
    fetched = conform_cells(extracted.rows.drop("season").join(owned.select("url", "season", "pid", "fn", "ln"), "url"), layout)
    game = ["pid", "season", "game_num"]
    new = fetched.select("pid", F.col("season").cast("int").alias("season"), "game_num", row.alias("new"))
    old = stored.withColumn("season", int_or_null("season")).join(
        owned.select("pid", "season").distinct(), ["pid", "season"], "left_semi").groupBy(*game).agg(
        F.min(row).alias("first"), F.max(row).alias("last"))
    same = F.lit(True)
    for name in game:
        same &= F.col(f"n.{name}").eqNullSafe(F.col(f"o.{name}"))
    unchanged = (F.col("new") == F.col("first")) & (F.col("new") == F.col("last"))
    change = (F.when(F.col("first").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(unchanged, "unchanged").otherwise("changed"))
    games = new.alias("n").join(old.alias("o"), same, "full").select(
        F.coalesce("n.pid", "o.pid").alias("pid"), F.coalesce("n.season", "o.season").alias("season"), change.alias("change"))
    return games.groupBy("pid", "season").agg(
        *(F.count_if(F.col("change") == kind).alias(kind) for kind in ("added", "changed", "removed", "unchanged")))


# ---------------------------------------------------------------- ingest

#: Warehouse tables that the ingest keeps current: their columns, and the keys that a load replaces.
TABLES = {
    "game_logs": (GAMELOG_COLUMNS, ["pid", "season"]),
    "fantasy_logs": (FANTASY_COLUMNS, ["pid", "season"]),
    "adv_rush_rec": (ADV_RUSH_REC_COLUMNS, ["pid", "season"]),
    "adv_passing": (ADV_PASSING_COLUMNS, ["pid", "season"]),
    "splits": (SPLIT_TABLE_COLUMNS, ["pid", "season", "split_family"]),
    "players": (PLAYER_COLUMNS, ["pid"]),
}


def start_warehouse(spark, root: str, stored: dict[str, DataFrame]) -> None:
    """Load the stored tables into the warehouse ``root``, but for those it has already."""
    for name, rows in stored.items():
        if not warehouse.has_rows(spark, f"{root}/{name}"):
            warehouse.write_snapshot(rows.select(*TABLES[name][0]), f"{root}/{name}")


def warehouse_rows(spark, root: str, name: str) -> DataFrame:
    """What the warehouse table ``name`` holds now."""
    return warehouse.current_rows(spark, f"{root}/{name}", *TABLES[name])


def compact_warehouse(spark, root: str) -> None:
    """Merge the loads that piled up in each warehouse table. Run it between ingests."""
    for name, layout in TABLES.items():
        warehouse.compact(spark, f"{root}/{name}", *layout)


def replace_seasons(spark, table: str, conformed: Conformed, layout: list[str]) -> DataFrame:
    """Replace what ``table`` holds for the player-seasons in scope; returns the table after."""
    warehouse.add_load(conformed.rows, conformed.scope, table, time.time_ns())
    return warehouse.current_rows(spark, table, layout, ["pid", "season"])


def _staged(spark, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` under the batch's stage folder and read it back.

    Several extractions and writes reuse the batch's items, profiles and pages;
    staging them cuts the lineage, so each later plan starts from a small scan
    instead of re-deriving (and re-optimizing) the whole chain, and a lost
    executor recomputes from the staged files rather than from the raw pages.
    """
    df.write.parquet(path)
    return spark.read.parquet(path)


def ingest_batch(spark, messages: DataFrame, fetched: Callable[[DataFrame], DataFrame], root: str,
                 current_season: int, site: str = SITE) -> None:
    """Ingest one batch of queued messages into the warehouse under ``root``.

    ``fetched`` gives every fetch of the pages named by a table of urls.

    Items are reduced to the latest per player; each item's profile gives its
    position, team and season links; links are scoped (all seasons for a full
    scrape, else the current one); only the scoped pages are parsed. Rejected
    messages, pages and rows are kept with their reasons in the table ``rejects``.
    """
    load, stage = time.time_ns(), run_folder(spark, "ingest-stage")
    latest = _staged(spark, queue.dedupe_work_batch(queue.work_items(messages)), f"{stage}/items")
    with few_pages_at_once(spark):
        parsed = _staged(spark, profile_pages.parsed_profiles(fetched(latest.select("url")), site), f"{stage}/profiles")
    prof, prof_rejects = profile_pages.profile_extract(parsed)
    players = _staged(spark, latest.join(
        prof.select("url", "pos", team_code_of_name("team_name").alias("team")), "url").select(*PLAYER_COLUMNS),
        f"{stage}/players")
    links = profile_pages.season_links(parsed, site)
    scoped = _staged(spark, identity.season_scope(latest, links, current_season,
                                                  carry=("pid", "fn", "ln")), f"{stage}/links")
    pages = profile_pages.cut_pages(fetched(scoped.select("url")), site, with_profiles=False)
    wanted = _staged(spark, scoped.join(pages.latest.select("url"), "url", "left_semi").withColumn(
        "season", F.col("season").cast("string")), f"{stage}/fetched-links")

    def owned(rows: DataFrame, kind: str) -> DataFrame:
        """The rows of the pages that each item asks for, beside the item's player."""
        owners = wanted.filter(F.col("kind") == kind).select("url", "season", "pid", "fn", "ln")
        return rows.drop("season").join(owners, "url")

    def scope_of(kind: str) -> DataFrame:
        return wanted.filter(F.col("kind") == kind).select("pid", "season")

    logs = extract.extract_stat_table(pages, "gamelog", site)
    game_logs = _staged(spark, conform_cells(owned(logs.rows, "gamelog"), GAMELOG_COLUMNS, clean=True),
                        f"{stage}/game-log-rows")
    usage = extract.extract_stat_table(pages, "fantasy", site)
    fantasy = warehouse.fill_dynasty_points(conform_cells(owned(usage.rows, "fantasy"), FANTASY_COLUMNS),
                                            scoring.scored_games(game_logs, players))
    adv = extract.extract_stat_table(pages, "adv_rush_rec", site)
    passing = extract.quarterback_only(extract.extract_stat_table(pages, "adv_passing", site), prof)
    passers = players.filter(F.col("pos") == "QB").select("pid")
    splits = extract.extract_splits(pages, site)
    split_rows = _staged(spark, conform_cells(
        owned(extract.route_tables(splits.rows), "splits"), SPLIT_TABLE_COLUMNS,
        identity=("pid", "fn", "ln", "season", "split_family", "table_name")), f"{stage}/split-rows")

    # Messages belong to the stream's session; read back, all that follows runs in the ingest's own, under its settings.
    rejects = _staged(spark, queue.message_rejects(messages), f"{stage}/message-rejects")
    for part in (prof_rejects, logs.rejects, usage.rejects, adv.rejects, passing.rejects, splits.rejects):
        rejects = rejects.unionByName(part, allowMissingColumns=True)
    rejects.write.parquet(f"{root}/rejects/load={load}")
    for name, rows, scope in (
            ("game_logs", game_logs, scope_of("gamelog")),
            ("fantasy_logs", fantasy, scope_of("fantasy")),
            ("adv_rush_rec", conform_cells(owned(adv.rows, "advanced"), ADV_RUSH_REC_COLUMNS), scope_of("advanced")),
            ("adv_passing", conform_cells(owned(passing.rows, "advanced"), ADV_PASSING_COLUMNS),
             scope_of("advanced").join(passers, "pid", "left_semi")),
            ("splits", split_rows, split_rows.select(*TABLES["splits"][1])),
            ("players", players, players.select("pid"))):
        warehouse.add_load(rows, scope, f"{root}/{name}", load)
