"""Warehouse writes: replace by scope, replays, emptied seasons, upserts and
the season-partitioned load, on small made-up tables."""

import os
import pathlib
import time

from gridiron import jobs
from gridiron.plans import ingest

DDL = "pid string, season string, game_num string, v string"


COLUMNS, KEYS = ["pid", "season", "game_num", "v"], ["pid", "season"]


def files(table):
    return {str(f): f.read_bytes() for f in pathlib.Path(table).rglob("*.parquet")}


def test_warehouse_load_counts_every_row(spark, odd):
    got = {(r.table_name, r.season): r.row_count for r in jobs.warehouse_load(spark, odd).collect()}
    for name in ("game_logs", "fantasy_logs"):
        df = spark.read.parquet(os.path.join(odd, f"{name}.parquet"))
        want = {s: n for s, n in df.groupBy("season").count().collect()}
        assert {s: n for (t, s), n in got.items() if t == name} == want
    assert got[("players", None)] == spark.read.parquet(os.path.join(odd, "players.parquet")).count()


def test_replace_player_seasons_keeps_unscoped_rows(spark, odd):
    stored = spark.read.parquet(os.path.join(odd, "game_logs.parquet"))
    after = jobs.replace_player_seasons(spark, odd)
    conformed = ingest.conform_gamelogs(spark.read.parquet(os.path.join(odd, "raw_pages.parquet")),
                                        spark.read.parquet(os.path.join(odd, "players.parquet")))
    touched = {(r.pid, r.season) for r in conformed.scope.collect()}
    outside = [tuple(r) for r in stored.select(*after.columns).collect() if (r.pid, r.season) not in touched]
    got = [tuple(r) for r in after.collect()]
    assert sorted((r for r in got if (r[0], r[3]) not in touched), key=repr) == sorted(outside, key=repr)
    assert sorted((r for r in got if (r[0], r[3]) in touched), key=repr) == sorted(
        (tuple(r) for r in conformed.rows.collect()), key=repr)


def test_replace_player_fantasy_keeps_unscoped_rows(spark, odd):
    from gridiron.schemas import FANTASY_COLUMNS
    stored = spark.read.parquet(os.path.join(odd, "fantasy_logs.parquet")).select(*FANTASY_COLUMNS)
    after = [tuple(r) for r in jobs.replace_player_fantasy(spark, odd).collect()]
    conformed = ingest.conform_stat_pages(spark.read.parquet(os.path.join(odd, "raw_pages.parquet")),
                                          spark.read.parquet(os.path.join(odd, "players.parquet")),
                                          "fantasy", FANTASY_COLUMNS)
    touched = {(r.pid, r.season) for r in conformed.scope.collect()}
    outside = [tuple(r) for r in stored.collect() if (r.pid, r.season) not in touched]
    assert sorted((r for r in after if (r[0], r[3]) not in touched), key=repr) == sorted(outside, key=repr)
    inside = [r for r in after if (r[0], r[3]) in touched]
    assert len(inside) == conformed.rows.count()
    assert any(r[-1] is not None for r in inside)   # dynasty points filled where a game scored


def test_second_splits_load_keeps_unseen_families(spark, odd, tmp_path):
    from pyspark.sql import functions as F

    table, second = str(tmp_path / "splits"), tmp_path / "second"
    before = {tuple(r) for r in jobs.replace_player_splits(spark, odd, table).collect()}
    family = sorted(r[2] for r in before)[0]
    # Fetched again for the test: pages whose first family has lost its rows but one.
    pages = spark.read.parquet(os.path.join(odd, "raw_pages.parquet")).filter("url like '%/splits/%'")
    pages.withColumn("fetched_at", F.col("fetched_at") + F.expr("interval 1 day")).withColumn(
        "html", F.regexp_replace("html", f">{family}<", ">Weather<")).write.parquet(str(second / "raw_pages.parquet"))
    spark.read.parquet(os.path.join(odd, "players.parquet")).write.parquet(str(second / "players.parquet"))
    incoming = {tuple(r) for r in jobs.replace_player_splits(spark, str(second)).collect()}
    after = [tuple(r) for r in jobs.replace_player_splits(spark, str(second), table).collect()]
    seen = {r[:3] for r in incoming}
    assert {r for r in before if r[:3] not in seen} and len(after) == len(set(after))
    assert set(after) == incoming | {r for r in before if r[:3] not in seen}
