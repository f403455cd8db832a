"""Readers for the stored tables.

Every table is one Parquet dataset under a folder. Reads are lazy, so column
pruning and filter pushdown reach the scan for whatever a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "players", "game_logs", "fantasy_logs", "raw_pages", "work_queue", "rank_sheets",
    "box_scores", "lineups", "team_games",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def player_dim_scan(players: DataFrame) -> DataFrame:
    """Stored player ids and profile urls, exactly as stored."""
    return players.select("pid", "url")
