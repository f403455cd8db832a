"""Id resolution and profile matching against plain-Python versions of the
same rules, over the regular and the odd tables."""

import hashlib
import os

import pytest

from gridiron import jobs

SITE = "https://www.example.com"


def players_of(spark, folder):
    return spark.read.parquet(os.path.join(folder, "players.parquet")).collect()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_resolve_player_ids_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    season = 2024
    roster = sorted((r for r in jobs.roster_extract(spark, folder).collect() if r.season == season),
                    key=lambda r: (r.url, r.row_pos))
    first = {}
    for r in roster:
        first.setdefault(r.player_url, r)
    holders = {}
    for p in players_of(spark, folder):
        holders.setdefault(p.url, []).append(p.pid)
    want = set()
    for url, r in first.items():
        ids = holders.get(url, [])
        if len(ids) == 0:
            want.add((url, r.fn, r.ln, r.age, hashlib.md5(url.encode()).hexdigest(), True))
        elif len(ids) == 1:
            want.add((url, r.fn, r.ln, r.age, ids[0], False))
    got = {tuple(r) for r in jobs.resolve_player_ids(spark, folder, season).collect()}
    assert got == want


def test_team_lookups(spark, odd):
    codes = {r.team: r.code for r in jobs.team_alias(spark, odd).collect()}
    for alias, code in {"KC": "KAN", "GB": "GNB", "SF": "SFO", "JAC": "JAX"}.items():
        if alias in codes:
            assert codes[alias] == code
    assert all(v == k for k, v in codes.items()
               if k not in {"KC", "GB", "TB", "SF", "NO", "LV", "NE", "JAC"})
