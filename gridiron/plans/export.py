"""Report exports: CSV sheets per season and position, JSON documents per player."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.plans.warehouse import in_folders
from gridiron.schemas import POINTS_TYPE

NULL_TEXT = "\\N"

SHEET_SCHEMA = ("pid string, ln string, fn string, team string, total string, scores string, "
                "season int, pos string")


def write_sheets_csv(sheet: DataFrame, path: str) -> None:
    """Write season sheets as CSV with a header, one folder per season and position.

    Points are written with two decimals; NULL is written as ``\\N`` so that
    blank text and NULL stay distinct after a round trip, in the position too:
    folders are named by copies of both columns.
    """
    out = sheet.select("pid", "ln", "fn", "team",
                       F.col("total").cast(POINTS_TYPE).cast("string").alias("total"),
                       "scores", "season", "pos")
    (in_folders(out, season_folder="season", pos_folder="pos").mode("overwrite")
     .option("header", True).option("nullValue", NULL_TEXT).option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_sheets_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read written sheets back."""
    rows = (spark.read.option("header", True).option("nullValue", NULL_TEXT)
            .option("emptyValue", "").schema(SHEET_SCHEMA).csv(path))
    return rows.select("pid", "season", "pos", "ln", "fn", "team",
                       F.col("total").cast(POINTS_TYPE).alias("total"), "scores")


def _cells_of(columns: list[str], skip: set[str]) -> F.Column:
    """A map of the non-NULL stored cells of a row, keyed by column name."""
    entries = [F.struct(F.lit(c).alias("k"), F.col(c).alias("v")) for c in columns if c not in skip]
    return F.map_from_entries(F.filter(F.array(*entries), lambda e: e["v"].isNotNull()))


def _sorted_by(entries, key: str):
    """Array of structs sorted by one text or number field (maps cannot be sorted directly)."""
    return F.array_sort(entries, lambda a, b: F.when(a[key] < b[key], -1)
                        .when(a[key] > b[key], 1).otherwise(0))


GAME = ["pid", "season", "game_num"]


def one_row_per_game(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One stored row of each game, and the rows that differ from it; both with their ``copies``.

    Of differing rows the first in the order of their cells, column by column, stands for the game.
    """
    versions = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    row = F.struct(*versions.columns)
    first = versions.groupBy(*GAME).agg(F.min(row).alias("first")).select("first")
    same_game = F.lit(True)
    for key in GAME:
        same_game &= F.col(key).eqNullSafe(F.col(f"first.{key}"))
    others = versions.join(first, same_game).filter(~row.eqNullSafe(F.col("first"))).drop("first")
    return first.select("first.*"), others


def player_documents(players: DataFrame, game_logs: DataFrame, fantasy_logs: DataFrame,
                     splits: DataFrame) -> DataFrame:
    """One nested document per stored player: identity and ``seasons``, each with its
    teams, its games and fantasy rows (by game number) and its splits (by family, then value).

    ``game_logs`` and ``fantasy_logs`` have one row per game, with ``copies``, so a
    document grows with a player's games and not with the rows stored for them.
    """
    key = ["pid", "season"]

    def games(rows: DataFrame, name: str) -> DataFrame:
        columns = [c for c in rows.columns if c != "copies"]
        cells = _cells_of(columns, {"pid", "fn", "ln", "season"}).alias("cells")
        return rows.select(*key, F.struct("game_num", "copies", cells).alias("game")).groupBy(*key).agg(
            _sorted_by(F.collect_list("game"), "game_num").alias(name))

    teams = game_logs.groupBy(*key).agg(
        F.sort_array(F.collect_set(F.when(F.trim("team") != "", F.col("team")))).alias("teams"))
    families = (splits.groupBy(*key, "split_family")
                .agg(_sorted_by(F.collect_list(F.struct("split_value", "cells")), "split_value").alias("values"))
                .groupBy(*key)
                .agg(_sorted_by(F.collect_list(F.struct("split_family", "values")), "split_family").alias("splits")))
    seasons = (games(game_logs, "gamelogs").join(teams, key, "full").join(games(fantasy_logs, "fantasy"), key, "full")
               .join(families, key, "full")
               .select("pid", F.struct(F.col("season").alias("year"), "teams", "gamelogs", "fantasy", "splits")
                       .alias("season_doc"))
               .groupBy("pid").agg(_sorted_by(F.collect_list("season_doc"), "year").alias("seasons")))
    docs = players.select("pid", "ln", "fn", "pos", F.col("team").alias("curr_team")).join(seasons, "pid", "left")
    return docs.select("pid", F.to_json(F.struct(*docs.columns), {"ignoreNullFields": "false"}).alias("json"))


def write_player_documents(players: DataFrame, game_logs: DataFrame, fantasy_logs: DataFrame,
                           splits: DataFrame, path: str) -> None:
    """Write ``documents``, one per player, and as ``other_rows`` the stored rows of
    these players that differ from the one in the document for the same game."""
    own = players.select("pid")
    logs, other_logs = one_row_per_game(game_logs.join(own, "pid", "left_semi"))
    fantasy, other_fantasy = one_row_per_game(fantasy_logs.join(own, "pid", "left_semi"))
    player_documents(players, logs, fantasy, splits).select("json").write.text(f"{path}/documents")
    for name, rows in (("game_logs", other_logs), ("fantasy_logs", other_fantasy)):
        rows.write.option("ignoreNullFields", "false").json(f"{path}/other_rows/table={name}")
