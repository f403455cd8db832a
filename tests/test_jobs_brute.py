"""Jobs without reference SQL checked against plain-Python versions of their
rules, over the regular and the odd tables."""

import datetime
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from gridiron import jobs

INT = re.compile(r"[+-]?[0-9]+")
NUM = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")

TYPED_INT = {"game_num": "game_num", "week_num": "week_num", "rec_tgt": "targets", "recs": "rec",
             "rec_yds": "rec_yds", "rec_td": "rec_td", "ru_att": "rush_att", "ru_yds": "rush_yds",
             "ru_td": "rush_td", "pa_comp": "pass_cmp", "pa_att": "pass_att", "pa_yds": "pass_yds",
             "pa_td": "pass_td", "pa_int": "pass_int", "pa_sack": "pass_sacked", "punt_ret": "punt_ret",
             "punt_ret_yds": "punt_ret_yds", "punt_ret_tds": "punt_ret_td", "fum": "fumbles",
             "fum_lost": "fumbles_lost", "off_snap_cnt": "offense", "st_snap_cnt": "special_teams"}
TYPED_DEC = {"yds_per_rec": "rec_yds_per_rec", "yds_per_tgt": "rec_yds_per_tgt",
             "yds_per_att": "rush_yds_per_att", "pa_yds_per_att": "pass_yds_per_att",
             "punt_yds_per_ret": "punt_ret_yds_per_ret", "age": "age", "catch_percent": "catch_pct",
             "comp_perc": "pass_cmp_perc", "pa_rate": "pass_rating", "off_snap_per": "off_pct",
             "st_snap_per": "st_pct"}


def _clean(s):
    if s is None:
        return None
    t = "0" if s == '"' else s
    t = t.strip()
    return t[:-1] if t.endswith("%") else t


def to_int(s):
    t = _clean(s)
    if t is None or not INT.fullmatch(t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def to_dec(s):
    t = _clean(s)
    if t is None or not NUM.fullmatch(t):
        return None
    v = Decimal(t).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal("1000000") else None


def to_date(s):
    try:
        return datetime.date.fromisoformat(s) if s and re.fullmatch(r"\d{4}-\d{2}-\d{2}", s) else None
    except ValueError:
        return None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_typed_gamelogs(spark, request, which):
    folder = request.getfixturevalue(which)
    stored = spark.read.parquet(os.path.join(folder, "game_logs.parquet")).collect()
    want = []
    for r in stored:
        d = r.asDict()
        out = {"pid": d["pid"], "season": to_int(d["season"]), "date": to_date(d["game_date"]),
               "away": d["game_location"] == "@", "team": d["team"], "opp": d["opp"],
               "game_res": d["game_result"]}
        out.update({k: to_int(d[v]) for k, v in TYPED_INT.items()})
        out.update({k: to_dec(d[v]) for k, v in TYPED_DEC.items()})
        want.append(out)
    got = [r.asDict() for r in jobs.typed_gamelogs(spark, folder).collect()]
    key = lambda d: repr(sorted(d.items()))
    assert sorted(got, key=key) == sorted(want, key=key)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_season_scope(spark, request, which):
    folder = request.getfixturevalue(which)
    items = jobs.work_items_decode(spark, folder).collect()
    latest = {}
    for it in items:
        if it.url not in latest or (it.sent_at, it.msg_id) > (latest[it.url].sent_at, latest[it.url].msg_id):
            latest[it.url] = it
    links = jobs.season_links(spark, folder).collect()
    want = {(l.player_url, l.kind, l.season, l.url, latest[l.player_url].full_scrape)
            for l in links if l.player_url in latest
            and (latest[l.player_url].full_scrape or l.season == 2024)}
    got = {tuple(r) for r in jobs.season_scope(spark, folder, "2024-10-15").collect()}
    assert got == want


def test_roster_lookup_explicit_keys(spark, odd):
    logs = spark.read.parquet(os.path.join(odd, "game_logs.parquet")).collect()
    players = {r.pid: r.ln for r in spark.read.parquet(os.path.join(odd, "players.parquet")).collect()}
    team, season = logs[0].team, int(logs[0].season)
    roster = {r.pid for r in logs if r.team == team and r.season.strip() == str(season)}
    lns = sorted({players.get(p) for p in roster if players.get(p)})
    keys = lns[:2] + sorted(roster)[:2] + ["Nobody", "12345"]
    want = set()
    for k in keys:
        for p in roster:
            if (k.isalpha() and players.get(p) == k) or (not k.isalpha() and p == k):
                want.add((k, p, players.get(p)))
    got = {tuple(r) for r in jobs.roster_lookup(spark, odd, team=team, season=season, keys=keys).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_upsert_players(spark, request, which):
    folder = request.getfixturevalue(which)
    items = {r.pid: r for r in jobs.dedupe_work_batch(spark, folder).collect()}
    prof = {r.url: r for r in jobs.profile_extract(spark, folder).collect()}
    codes = {r.url: r.team for r in jobs.team_name_to_code(spark, folder).collect()}
    incoming = {pid: (pid, it.fn, it.ln, prof[it.url].pos, codes[it.url], it.age, it.url)
                for pid, it in items.items() if it.url in prof}
    stored = spark.read.parquet(os.path.join(folder, "players.parquet")).collect()
    want = {tuple(r) for r in stored if r.pid not in incoming} | set(incoming.values())
    assert {tuple(r) for r in jobs.upsert_players(spark, folder).collect()} == want


def test_gamelog_fantasy_join(spark, odd):
    logs = spark.read.parquet(os.path.join(odd, "game_logs.parquet")).collect()
    fantasy = spark.read.parquet(os.path.join(odd, "fantasy_logs.parquet")).collect()
    teams = {r.pid: r.team for r in spark.read.parquet(os.path.join(odd, "players.parquet")).collect()}
    key = ("pid", "season", "game_num")
    versions = {}
    for f in fantasy:
        d = f.asDict()
        versions.setdefault(tuple(d[k] for k in key), set()).add(
            tuple((c, v) for c, v in d.items() if c not in key))
    stat_cols = [c for c in fantasy[0].asDict() if c not in key]
    want = []
    for r in logs:
        d = r.asDict()
        found = versions.get(tuple(d[k] for k in key), set())
        one = dict(next(iter(found))) if len(found) == 1 else {}
        status = "missing" if not found else ("matched" if len(found) == 1 else "ambiguous")
        row = [d["pid"], d["fn"], d["ln"], d["season"], teams.get(d["pid"])]
        row += [v for c, v in d.items() if c not in ("pid", "fn", "ln", "season")]
        row += [one.get(c) for c in stat_cols] + [status]
        want.append(tuple(row))
    got = [tuple(r) for r in jobs.gamelog_fantasy_join(spark, odd).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {w[-1] for w in want} >= {"matched", "missing"}


def _single_holders(spark, folder):
    holders = {}
    for p in spark.read.parquet(os.path.join(folder, "players.parquet")).collect():
        holders.setdefault(p.url, []).append(p)
    return {u: ps[0] for u, ps in holders.items() if len(ps) == 1}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_conform_schema(spark, request, which):
    from gridiron.schemas import GAMELOG_COLUMNS
    folder = request.getfixturevalue(which)
    owners = _single_holders(spark, folder)
    want = []
    for r in jobs.gamelog_extract(spark, folder).collect():
        p = owners.get(r.player_url)
        if p is None:
            continue
        row = {"pid": p.pid, "fn": p.fn, "ln": p.ln, "season": str(r.season)}
        want.append(tuple(row[c] if c in row else r.cells.get(c) for c in GAMELOG_COLUMNS))
    got = [tuple(r) for r in jobs.conform_schema(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_replace_player_splits_without_stored_table(spark, request, which):
    folder = request.getfixturevalue(which)
    owners = _single_holders(spark, folder)
    want = {(owners[r.url.split("/splits/")[0] + ".htm"].pid, r.season, r.split_family, r.split_value,
             r.table_name)
            for r in jobs.route_tables(spark, folder).collect()
            if r.url.split("/splits/")[0] + ".htm" in owners}
    got = [tuple(r) for r in jobs.replace_player_splits(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def _check_conform(spark, folder, job, extract_job, layout):
    from gridiron import schemas
    columns = getattr(schemas, layout)
    owners = _single_holders(spark, folder)
    want = []
    for r in getattr(jobs, extract_job)(spark, folder).collect():
        p = owners.get(r.player_url)
        if p is not None:
            ident = {"pid": p.pid, "fn": p.fn, "ln": p.ln, "season": str(r.season)}
            want.append(tuple(ident[c] if c in ident else r.cells.get(c) for c in columns))
    result = getattr(jobs, job)(spark, folder)
    assert [f.name for f in result.schema.fields] == columns
    assert sorted((tuple(r) for r in result.collect()), key=repr) == sorted(want, key=repr)
    return len(want)


@pytest.mark.parametrize("job, extract_job, layout", [
    ("adv_rush_rec_conform", "adv_rush_rec_extract", "ADV_RUSH_REC_COLUMNS"),
    ("adv_passing_conform", "adv_passing_extract", "ADV_PASSING_COLUMNS"),
    ("fantasy_conform", "fantasy_extract", "FANTASY_COLUMNS"),
])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stat_page_conform(spark, request, which, job, extract_job, layout):
    _check_conform(spark, request.getfixturevalue(which), job, extract_job, layout)


def test_adv_passing_conform_where_quarterbacks_are_known(spark, sf01):
    # at the smaller scales every quarterback page belongs to an unknown or shared url
    assert _check_conform(spark, sf01, "adv_passing_conform", "adv_passing_extract",
                          "ADV_PASSING_COLUMNS") > 0
