"""Stat rows out of fetched pages: game logs, advanced logs, fantasy rows, splits.

Each extractor returns the kept rows and, separately, the rejected rows with a
reason. Order-dependent rules (the last row per game wins, split labels carry
forward) are windows partitioned by page url, which reuse the partitioning of
the latest-fetch window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridiron.functions.dates import season_of_text
from gridiron.sources.pages import SITE, latest_table_rows, player_url_of

STAT_TABLES = {
    "gamelog": ("gamelog", "stats"),
    "adv_rush_rec": ("advanced", "advanced_rushing_and_receiving"),
    "adv_passing": ("advanced", "advanced_passing"),
    "fantasy": ("fantasy", "player_fantasy"),
}

REJECT_COLUMNS = ["source", "url", "row_pos", "reason"]


@dataclass
class Extracted:
    rows: DataFrame
    rejects: DataFrame


def _rejects(df: DataFrame, source: str, reason) -> DataFrame:
    return df.select(F.lit(source).alias("source"), "url",
                     F.col("row_pos").cast("int").alias("row_pos"), reason.alias("reason"))


def body_rows(raw_pages: DataFrame, kind: str, table_id: str, site: str = SITE) -> DataFrame:
    """Non-header body rows of one table on the latest fetch of each page of ``kind``."""
    return latest_table_rows(raw_pages, kind, [(table_id, 1)], site).filter(~F.col("is_header"))


def last_row_per_game(rows: DataFrame) -> DataFrame:
    """Keep the last row in page order per url and ``game_num`` text (blank included)."""
    w = Window.partitionBy("url", "game_num").orderBy(F.col("row_pos").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def extract_stat_table(raw_pages: DataFrame, which: str, site: str = SITE) -> Extracted:
    """One cell map per game for the stat table ``which`` (see ``STAT_TABLES``).

    Rows without a ``game_num`` cell are rejected; of the rest the last row per
    game number survives. ``row_pos`` counts all body rows, header rows included.
    """
    kind, table_id = STAT_TABLES[which]
    rows = body_rows(raw_pages, kind, table_id, site)
    has_key = F.map_contains_key("cells", "game_num")
    kept = last_row_per_game(rows.filter(has_key).withColumn("game_num", F.col("cells")["game_num"]))
    out = kept.select("url", player_url_of(F.col("url")).alias("player_url"),
                      season_of_text("url").alias("season"), "game_num",
                      F.col("row_pos").cast("int").alias("row_pos"), "cells")
    rejects = _rejects(rows.filter(~has_key), which, F.lit("row without game_num"))
    return Extracted(out, rejects)


def last_row_wins(raw_pages: DataFrame, site: str = SITE) -> DataFrame:
    """Which game-log row survives per game number on each page."""
    return extract_stat_table(raw_pages, "gamelog", site).rows.select("url", "game_num", "row_pos")


def quarterback_only(extracted: Extracted, profiles: DataFrame) -> Extracted:
    """Keep rows (and rejects) of pages whose player's profile position is exactly QB."""
    qbs = profiles.filter(F.col("pos") == "QB").select(F.col("url").alias("_qb_url"))
    rows = extracted.rows.join(qbs, F.col("player_url") == F.col("_qb_url"), "left_semi")
    rejects = extracted.rejects.join(qbs, player_url_of(F.col("url")) == F.col("_qb_url"),
                                     "left_semi")
    return Extracted(rows, rejects)


# ---------------------------------------------------------------- splits

SPLIT_TABLES = [("stats", 1), ("advanced_splits", 2)]
SPLIT_LABELS = {1: "split_id", 2: "split_type"}


def split_rows(raw_pages: DataFrame, site: str = SITE) -> DataFrame:
    """Non-header rows of both split tables, in page order, with their label text."""
    rows = latest_table_rows(raw_pages, "splits", SPLIT_TABLES, site).filter(~F.col("is_header"))
    label = (F.when(F.col("table_pos") == 1, F.col("cells")[SPLIT_LABELS[1]])
             .otherwise(F.col("cells")[SPLIT_LABELS[2]]))
    return rows.withColumn("label", label)


def split_families(raw_pages: DataFrame, site: str = SITE) -> Extracted:
    """Give each split row its family and keep only each family's last block.

    A non-blank label opens a block; later rows inherit it across both tables.
    A repeated label's later block replaces the earlier one. Rows before the
    first label are rejected.
    """
    rows = split_rows(raw_pages, site)
    opens = F.when(F.trim(F.col("label")) != "", F.col("label"))
    running = (Window.partitionBy("url").orderBy("table_pos", "row_pos")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = (rows.withColumn("split_family", F.last(opens, ignorenulls=True).over(running))
              .withColumn("_block", F.count(opens).over(running)))
    labelled = filled.filter(F.col("split_family").isNotNull())
    last_block = F.max("_block").over(Window.partitionBy("url", "split_family"))
    kept = labelled.withColumn("_last", last_block).filter(F.col("_block") == F.col("_last"))
    rejects = _rejects(filled.filter(F.col("split_family").isNull()), "splits",
                       F.lit("split row before any family label"))
    return Extracted(kept.drop("_block", "_last"), rejects)


def split_family_fill(raw_pages: DataFrame, site: str = SITE) -> DataFrame:
    return split_families(raw_pages, site).rows.select(
        "url", "split_family", F.col("table_pos").cast("int").alias("table_pos"),
        F.col("row_pos").cast("int").alias("row_pos"))


def extract_splits(raw_pages: DataFrame, site: str = SITE) -> Extracted:
    """One cell map per page, split family and split value (last row in the block wins)."""
    fam = split_families(raw_pages, site)
    rows = fam.rows.withColumn("split_value", F.col("cells")["split_value"])
    w = Window.partitionBy("url", "split_family", "split_value").orderBy(
        F.col("table_pos").desc(), F.col("row_pos").desc())
    kept = rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    out = kept.select("url", player_url_of(F.col("url")).alias("player_url"),
                      season_of_text("url").alias("season"), "split_family", "split_value", "cells")
    return Extracted(out, fam.rejects)


LEAGUE_FAMILY = "League"


def split_table_name(family) -> F.Column:
    """``splits_<family in lower case, spaces as underscores>_table``."""
    return F.concat(F.lit("splits_"), F.replace(F.lower(family), F.lit(" "), F.lit("_")),
                    F.lit("_table"))


def route_tables(splits: DataFrame) -> DataFrame:
    """Target table name of every split row; the League family is dropped."""
    return (splits.filter(~F.col("split_family").eqNullSafe(F.lit(LEAGUE_FAMILY)))
            .withColumn("table_name", split_table_name(F.col("split_family"))))
