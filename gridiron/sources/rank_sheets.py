"""Ranking sheets: CSV files of ranked players, one header row every hundred rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.functions.names import first_name, last_name_rest, last_name_token, name_tokens
from gridiron.functions.teams import canonical_team

SHEET_COLUMNS = ["rk", "player_name", "team", "pos", "sos_season", "sos_playoffs", "ecr_vs_adp"]
HEADER_RANK = "RK"


def read_rank_sheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ranking-sheet CSV files as text rows with the file name as ``sheet``.

    Every field is read as text; blank fields stay blank (``\\N`` marks NULL).
    """
    schema = ", ".join(f"`{c}` string" for c in SHEET_COLUMNS)
    rows = (spark.read.option("header", "false").option("escape", '"')
            .option("nullValue", "\\N").schema(schema).csv(path))
    return rows.select(F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("sheet"), "*")


def body_rows(rank_sheets: DataFrame) -> DataFrame:
    """Rows that are not repeated header rows (``rk`` exactly ``RK``)."""
    return rank_sheets.filter(~F.col("rk").eqNullSafe(F.lit(HEADER_RANK)))


def rank_sheet_scan(rank_sheets: DataFrame) -> DataFrame:
    """Rank, first and second name token, two-letter position and canonical team."""
    tokens = name_tokens("player_name")
    return body_rows(rank_sheets).select(
        "sheet",
        F.when(F.col("rk").rlike(r"^[0-9]+$"), F.col("rk").try_cast("int")).alias("rank"),
        first_name(tokens).alias("fn"),
        last_name_token(tokens).alias("ln"),
        F.substring("pos", 1, 2).alias("pos"),
        canonical_team("team").alias("team"),
        F.col("player_name").alias("raw_name"),
        F.col("pos").alias("raw_pos"),
    )


def split_names(rank_sheets: DataFrame) -> DataFrame:
    """First name plus last name under the sheet rule (token 2) and the roster rule (tokens 2+)."""
    tokens = name_tokens("player_name")
    return body_rows(rank_sheets).select(
        "sheet", "rk", "player_name",
        first_name(tokens).alias("fn"),
        last_name_token(tokens).alias("ln_sheet"),
        last_name_rest(tokens).alias("ln_roster"),
    )


def ranked_player_scores(rank_sheets: DataFrame, players: DataFrame, season_points: DataFrame) -> DataFrame:
    """Each ranked player beside the stored player of that name and position and the season's points.

    The season is the year in the sheet's name. ``points_rank`` places the row by
    points within its sheet; it is worked out from one row per score, so a sheet of
    any length is ranked without gathering its rows.
    """
    scan = rank_sheet_scan(rank_sheets)
    year = F.regexp_extract("sheet", r"(?<![0-9])([0-9]{4})(?![0-9])", 1)
    ranked = scan.select(
        "sheet", "rank", F.col("raw_name").alias("player_name"), year.try_cast("int").alias("season"),
        F.trim("raw_name").alias("_name"), F.regexp_replace("raw_pos", "[0-9]+$", "").alias("_pos"))
    stored = players.groupBy(F.concat(F.trim("fn"), F.lit(" "), F.trim("ln")).alias("_name"), F.col("pos").alias("_pos")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("pid").alias("_pid"))
    matched = ranked.join(stored, ["_name", "_pos"], "left").select(
        "sheet", "rank", "player_name", "season",
        F.when(F.col("_n") == 1, "matched").when(F.col("_n") > 1, "ambiguous").otherwise("unknown").alias("match_status"),
        F.when(F.col("_n") == 1, F.col("_pid")).alias("pid"))
    scored = matched.join(season_points.select("pid", "season", "games", "points"), ["pid", "season"], "left")
    ahead = F.sum("_rows").over(Window.partitionBy("_sheet").orderBy(F.desc("_points")).rowsBetween(
        Window.unboundedPreceding, -1))
    places = scored.filter("points is not null").groupBy(F.col("sheet").alias("_sheet"), F.col("points").alias("_points")).agg(
        F.count(F.lit(1)).alias("_rows")).select("_sheet", "_points", (F.coalesce(ahead, F.lit(0)) + 1).cast("int").alias("points_rank"))
    return scored.join(places, F.col("sheet").eqNullSafe(F.col("_sheet")) & (F.col("points") == F.col("_points")), "left").select(
        "sheet", "rank", "player_name", "season", "match_status", "pid", "games", "points", "points_rank")
