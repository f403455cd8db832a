"""Season, weekly and lineup aggregates over scored games.

All of them are hash aggregations with map-side partial aggregation, so a
player holding a large share of the rows is pre-combined in every task before
the shuffle. A season's score list gathers each distinct score once with its
count, so rows repeated under one id don't make the gathered group grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridiron.functions.cells import INT_TEXT
from gridiron.functions.teams import canonical_team
from gridiron.schemas import POINTS_TYPE

WEEKS = 16


def season_points(game_points: DataFrame) -> DataFrame:
    """Games and the sum of rounded game points per player and season."""
    return (game_points.groupBy("pid", "season")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.sum("points").cast(POINTS_TYPE).alias("points")))


def weekly_points_pivot(game_points: DataFrame, players: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """Per player and season: the season total beside one column per week 1..weeks.

    Each week column is a conditional sum computed in the same aggregation as
    the total, so there is one shuffle and no pivot pre-pass. Games without a
    week or beyond ``weeks`` count only in the total.
    """
    zero = F.lit(0).cast(POINTS_TYPE)
    week_cols = [
        F.coalesce(F.sum(F.when(F.col("week_num") == w, F.col("points"))), zero)
        .cast(POINTS_TYPE).alias(f"week_{w}")
        for w in range(1, weeks + 1)
    ]
    per_season = (game_points.groupBy("pid", "season")
                  .agg(F.sum("points").cast(POINTS_TYPE).alias("total"), *week_cols))
    dim = players.select("pid", "ln", "fn", "pos", "team")
    return (per_season.join(dim, "pid", "inner")
            .select("ln", "fn", "pos", "season", "team", "total",
                    *[f"week_{w}" for w in range(1, weeks + 1)]))


def season_teams(game_logs: DataFrame) -> DataFrame:
    """Sorted distinct non-blank team codes per player and season text."""
    blank_free = F.when(F.trim(F.col("team")) != "", F.col("team"))
    return (game_logs.groupBy("pid", "season")
            .agg(F.sort_array(F.collect_set(blank_free)).alias("teams"))
            .select("pid", F.col("season").try_cast("int").alias("season"), "teams"))


def position_season_sheet(game_points: DataFrame, players: DataFrame) -> DataFrame:
    """Per player and season: total and the game scores in week order, comma-joined.

    Games are ordered by week (missing weeks last), then game number, then
    points; there is no gap filling.
    """
    per_score = (game_points.groupBy("pid", "season", "week_num", "game_num", "points")
                 .agg(F.count(F.lit(1)).cast("int").alias("times")))
    per_season = (per_score.groupBy("pid", "season")
                  .agg(F.sum(F.col("points") * F.col("times")).cast(POINTS_TYPE).alias("total"),
                       F.sort_array(F.collect_list(F.struct(
                           F.col("week_num").isNull().alias("no_week"),
                           F.col("week_num"), F.col("game_num"), F.col("points"), F.col("times")))).alias("games")))
    scores = F.array_join(F.flatten(F.transform("games", lambda g: F.array_repeat(
        g["points"].cast(POINTS_TYPE).cast("string"), g["times"]))), ",")
    dim = players.select("pid", "pos", "ln", "fn", "team")
    return (per_season.join(dim, "pid", "inner")
            .select("pid", "season", "pos", "ln", "fn", "team", "total",
                    scores.alias("scores")))


def lineup_total(lineups: DataFrame, line_points: DataFrame) -> DataFrame:
    """Picks and summed points per lineup; a pick with no line adds 0.

    Box-score points are first summed per (pid, season, game_num) so the join
    is many-to-one and a repeated line counts each time.
    """
    per_game = (line_points.groupBy("pid", "season", "game_num")
                .agg(F.sum("points").alias("game_points")))
    picks = lineups.join(per_game, ["pid", "season", "game_num"], "left")
    return (picks.groupBy("lineup_id")
            .agg(F.count(F.lit(1)).alias("picks"),
                 F.coalesce(F.sum("game_points"), F.lit(0)).cast(POINTS_TYPE).alias("points")))


SUMMED_STATS = ("pass_cmp", "pass_att", "pass_yds", "pass_td", "pass_int", "rush_att", "rush_yds",
                "rush_td", "targets", "rec", "rec_yds", "rec_td")


def player_season_summary(scored: DataFrame, players: DataFrame) -> DataFrame:
    """Games, starts, stat totals and points per player and season.

    ``scored`` holds scored games with the stored cells of ``SUMMED_STATS``,
    ``status`` and ``gs`` beside them. Cells that aren't whole numbers add 0.
    """
    def total(stat: str) -> F.Column:
        text = F.trim(stat)
        number = F.when(text.rlike(INT_TEXT), F.regexp_replace(text, r"^\+", "").try_cast("bigint"))
        return F.coalesce(F.sum(number), F.lit(0)).cast("bigint").alias(stat)

    active = F.col("status").isNull() | (F.trim("status") == "")
    sums = scored.groupBy("pid", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(active).alias("active_games"),
        F.count_if(F.col("gs").eqNullSafe(F.lit("*"))).alias("starts"),
        *[total(stat) for stat in SUMMED_STATS],
        F.sum("points").cast(POINTS_TYPE).alias("points"))
    return sums.join(players.select("pid", "fn", "ln", "pos"), "pid", "left").select(
        "pid", "season", "fn", "ln", "pos", "games", "active_games", "starts", *SUMMED_STATS, "points")


def points_allowed(game_points: DataFrame, players: DataFrame) -> DataFrame:
    """What each defense allows each position per game, and its rank among the defenses of the season.

    ``game_points`` are scored games with their ``opp``; a blank one names no defense. A
    defense's games are its weeks with any scored row, so they are the same for all positions.
    """
    weeks = game_points.filter(F.trim("opp") != "").groupBy(
        "season", canonical_team("opp").alias("defense"), "week_num", "pid").agg(F.sum("points").alias("points"))
    games = weeks.groupBy("season", "defense").agg(F.count_distinct("week_num").alias("games"))
    points = weeks.join(players.filter(F.trim("pos") != "").select("pid", "pos"), "pid").groupBy(
        "season", "defense", "pos").agg(F.sum("points").cast(POINTS_TYPE).alias("points"))
    same = F.col("p.season").eqNullSafe(F.col("g.season")) & (F.col("p.defense") == F.col("g.defense"))
    rated = points.alias("p").join(games.alias("g"), same).select("p.*", "games").withColumn(
        "points_per_game", F.round(F.col("points") / F.nullif("games", F.lit(0)), 2).cast(POINTS_TYPE))
    rank = F.rank().over(Window.partitionBy("season", "pos").orderBy(F.desc_nulls_last("points_per_game")))
    return rated.select("season", "defense", "pos", "games", "points", "points_per_game",
                        F.when(F.col("points_per_game").isNotNull(), rank).alias("allowed_rank"))
