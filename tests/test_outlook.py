"""Points allowed, projections and the ingest preview, against plain loops over the rows they rest on."""

import collections
import decimal
import os

import pytest
from pyspark.sql import functions as F

from gridiron import jobs
from gridiron.functions.cells import row_fingerprint
from gridiron.operators import aggregates, projections, scoring
from gridiron.plans import ingest
from gridiron.schemas import ADV_PASSING_COLUMNS, ADV_RUSH_REC_COLUMNS, FANTASY_COLUMNS, GAMELOG_COLUMNS


def cents(value):
    return value.quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)


def test_points_allowed(spark, odd):
    read = lambda name: spark.read.parquet(os.path.join(odd, f"{name}.parquet"))
    players = read("players").dropDuplicates(["pid"])
    games = scoring.scored_games(read("game_logs"), players, carry=("opp",))
    codes = {r.team: r.code for r in jobs.team_alias(spark, odd).collect()}
    pos = {r.pid: r.pos for r in players.collect()}
    weeks, points = collections.defaultdict(set), collections.Counter()
    for r in games.collect():
        if r.opp and r.opp.strip():
            defense = codes.get(r.opp, r.opp)
            weeks[r.season, defense] |= {r.week_num} - {None}
            if (pos.get(r.pid) or "").strip():
                points[r.season, defense, pos[r.pid]] += r.points
    rates = {key: cents(total / len(weeks[key[:2]])) if weeks[key[:2]] else None for key, total in points.items()}
    want = {key: (len(weeks[key[:2]]), points[key], rate, None if rate is None else 1 + sum(
        other is not None and other > rate for k, other in rates.items() if (k[0], k[2]) == (key[0], key[2])))
        for key, rate in rates.items()}
    assert {tuple(r[:3]): tuple(r[3:]) for r in aggregates.points_allowed(games, players).collect()} == want


def test_projections_beat_the_last_average_and_ignore_later_seasons(spark, sf01):
    points = jobs.season_points(spark, sf01).cache()
    for season in (2022, 2024):
        projected = projections.season_projections(points, season)
        error = projections.errors(projected, points, season, "projected_points", "last_average").first()
        assert error.players >= 40 and error.projected_points < 0.95 * error.last_average
    later = points.withColumn("points", F.when(F.col("season") >= 2024, F.col("points") + 99).otherwise(F.col("points")))
    rows = lambda df: sorted((r.pid, r.last_season, r.games, round(r.projected_points, 6)) for r in df.collect())
    assert rows(projections.season_projections(later, 2024)) == rows(projected)
    first = points.agg(F.min("season")).first()[0]
    assert projections.season_projections(points, first).isEmpty()
    only = projections.season_projections(points, first + 1)
    assert only.count() == points.filter(F.col("season") == first).count()


@pytest.mark.parametrize("name, job, kind, layout", [
    ("game_logs", jobs.gamelog_extract, "gamelog", GAMELOG_COLUMNS),
    ("fantasy_logs", jobs.fantasy_extract, "fantasy", FANTASY_COLUMNS),
    ("adv_rush_rec_logs", jobs.adv_rush_rec_extract, "advanced", ADV_RUSH_REC_COLUMNS),
    ("adv_passing_logs", jobs.adv_passing_extract, "advanced", ADV_PASSING_COLUMNS)])
def test_ingest_preview(spark, odd, preview, name, job, kind, layout):
    read = lambda table: spark.read.parquet(os.path.join(odd, f"{table}.parquet"))
    holders = collections.defaultdict(list)
    for r in read("players").collect():
        holders[r.url].append(r.pid)
    pages = {r.url: (holders[r.player_url][0], r.season) for r in ingest.fetched_pages(read("raw_pages"), kind).collect()
             if len(holders[r.player_url]) == 1}
    cells = [c for c in layout if c not in ("pid", "fn", "ln", "season", "dynasty_points")]
    row = lambda values: tuple("0" if values.get(c) == '"' else values.get(c) for c in cells)
    new = {(*pages[r.url], r.game_num): row(r.cells) for r in job(spark, odd).collect() if r.url in pages}
    old = collections.defaultdict(set)
    for r in read(name).collect():
        key = (r.pid, int(r.season) if (r.season or "").isdigit() else None)
        if key in pages.values():
            old[(*key, r.game_num)].add(row(r.asDict()))
    want = collections.defaultdict(collections.Counter)
    for game in new.keys() | old.keys():
        want[game[:2]]["added" if game not in old else "removed" if game not in new
                       else "unchanged" if old[game] == {new[game]} else "changed"] += 1
    assert preview[name] == {key: tuple(n[c] for c in ("added", "changed", "removed", "unchanged")) for key, n in want.items()}


@pytest.fixture(scope="module")
def preview(spark, odd):
    found = collections.defaultdict(dict)
    for r in jobs.ingest_preview(spark, odd).collect():
        found[r.table_name][r.pid, r.season] = tuple(r[3:])
    return found


def test_fingerprints_tell_nulls_and_blanks_apart(spark):
    rows = [("a", None, ""), ("a", "", None), (None, "a", ""), ("", "a", None), ("a", "", ""), ("ab", "", ""), (None, None, None)]
    made = spark.createDataFrame(rows * 2, "x string, y string, z string")
    assert made.select(row_fingerprint(*map(F.col, "xyz"))).distinct().count() == len(rows)
