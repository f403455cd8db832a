"""Points per game in a coming season, projected from earlier ones.

Every earlier season counts, later ones more, and each player's average is drawn
towards that of all players, the more so the fewer games it rests on. How fast seasons
fade and how strong the draw is are chosen by how well they would have projected the
last finished season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a season counts against the one after it, and how many games of the overall average are mixed in.
CHOICES = [(fade, games) for fade in (0.4, 0.6, 0.8, 1.0) for games in (4, 8, 16, 32, 64)]


def averages(season_points: DataFrame, season: int, choices: list[tuple[float, int]]) -> DataFrame:
    """Per player with an earlier season: the last one and its average, all games, and a projection for each choice."""
    earlier = season_points.filter(F.col("season") < season).withColumn("points", F.col("points").cast("double"))
    overall = earlier.agg((F.sum("points") / F.sum("games")).alias("overall"))
    fades = sorted({fade for fade, _ in choices})
    weight = lambda fade: F.pow(F.lit(fade), F.lit(season - 1) - F.col("season"))
    summed = earlier.groupBy("pid").agg(
        F.max("season").alias("last_season"), F.max_by(F.col("points") / F.col("games"), "season").alias("last_average"),
        F.sum("games").alias("games"),
        *(F.sum(weight(fade) * F.col(name)).alias(f"{name}_{i}") for i, fade in enumerate(fades) for name in ("points", "games")))

    def projected(fade: float, games: int) -> Column:
        i = fades.index(fade)
        return (F.col(f"points_{i}") + games * F.col("overall")) / (F.col(f"games_{i}") + games)

    # One row with the overall average goes along with every player.
    return summed.join(F.broadcast(overall)).select(
        "pid", "last_season", "last_average", "games", *(projected(*choice).alias(f"choice_{k}") for k, choice in enumerate(choices)))


def errors(projected: DataFrame, season_points: DataFrame, season: int, *columns: str) -> DataFrame:
    """One row: players that also played ``season``, and the mean absolute error of each column against it."""
    actual = season_points.filter(F.col("season") == season).select(
        "pid", (F.col("points").cast("double") / F.col("games")).alias("actual"))
    return projected.join(actual, "pid").agg(
        F.count("*").alias("players"), *(F.avg(F.abs(F.col(c) - F.col("actual"))).alias(c) for c in columns))


def season_projections(season_points: DataFrame, season: int) -> DataFrame:
    """Per player with an earlier season: ``projected_points`` per game in ``season``, beside ``last_average``."""
    names = [f"choice_{k}" for k in range(len(CHOICES))]
    tried = errors(averages(season_points, season - 1, CHOICES), season_points, season - 1, *names).first()
    best = min(range(len(CHOICES)), key=lambda k: tried[names[k]]) if tried.players else len(CHOICES) // 2
    return averages(season_points, season, [CHOICES[best]]).withColumnRenamed("choice_0", "projected_points")
