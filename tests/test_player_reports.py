"""Season summaries, ranked players, rejected cells, pages to fetch and merged ids,
compared with plain-Python versions of their rules."""

import collections
import os
import re

import pytest

from gridiron import jobs

FOLDERS = ["sf001", "odd"]
WHOLE = re.compile(r"[+-]?[0-9]+")


def table(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(os.path.join(folder, f"{name}.parquet")).collect()]


def bad_count(text):
    if text is None or text.strip(" ") == "" or text == '"':
        return False
    text = text.strip(" ")
    return not (WHOLE.fullmatch(text) and -2 ** 31 <= int(text) < 2 ** 31)


def bad_percentage(text):
    if text is None or text.strip(" ") == "" or text == '"':
        return False
    return not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)%?", text.strip(" "))


def used_cells(row):
    """(job, column) of every cell that a job reads in a game-log row."""
    groups = {"pass": ("pass_att", ["pass_yds", "pass_td", "pass_int"]), "rush": ("rush_att", ["rush_yds", "rush_td"]),
              "rec": ("rec", ["rec", "rec_yds", "rec_td"])}
    for gate, columns in groups.values():
        if row[gate] is not None:
            yield from (("dynasty_game_points", c) for c in columns)
    yield from (("dynasty_game_points", c) for c in ("fumbles", "fumbles_lost", "two_pt_md", "kick_ret_td", "punt_ret_td"))
    if not (row["team"] or "").strip(" ") or not (row["week_num"] or "").strip(" ") or not re.fullmatch(
            r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", (row["age"] or "").strip(" ")):
        return
    rush = ("rush_att", ["rush_att", "rush_yds", "rush_td"])
    for job, parts in (("qb_game_report", [("pass_att", ["pass_cmp", "pass_att", "pass_yds", "pass_td", "pass_int"]), rush]),
                       ("flex_game_report", [rush, ("rec", ["targets", "rec", "rec_yds", "rec_td"])])):
        for gate, columns in parts:
            if row[gate] is not None:
                yield from ((job, c) for c in columns)
        yield from ((job, c) for c in ("fumbles", "fumbles_lost", "offense", "off_pct"))


@pytest.mark.parametrize("which", FOLDERS)
def test_stat_rejects(spark, request, which):
    folder = request.getfixturevalue(which)
    want = collections.Counter()
    for row in {tuple(r.items()) for r in table(spark, folder, "game_logs")}:
        row = dict(row)
        for job, column in used_cells(row):
            if (bad_percentage if column == "off_pct" else bad_count)(row[column]):
                want[job, row["pid"], row["season"], row["game_num"], column, row[column]] += 1
    got = jobs.stat_rejects(spark, folder).drop("reason").collect()
    assert want and collections.Counter(map(tuple, got)) == want


@pytest.mark.parametrize("which", FOLDERS)
def test_player_season_summary(spark, request, which):
    folder = request.getfixturevalue(which)
    want = {}
    for row in {tuple(r.items()) for r in table(spark, folder, "game_logs")}:
        row = dict(row)
        if any(job == "dynasty_game_points" and bad_count(row[c]) for job, c in used_cells(row)):
            continue
        sums = want.setdefault((row["pid"], int(row["season"])), collections.Counter())
        sums["active_games"] += not (row["status"] or "").strip(" ")
        sums["starts"] += row["gs"] == "*"
        for stat in ("pass_cmp", "pass_yds", "rush_att", "targets", "rec_td"):
            text = (row[stat] or "").strip(" ")
            sums[stat] += int(text) if WHOLE.fullmatch(text) else 0
    got = {(r.pid, r.season): r for r in jobs.player_season_summary(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][name] == n for k, sums in want.items() for name, n in sums.items())
    points = {(r.pid, r.season): (r.games, r.points) for r in jobs.season_points(spark, folder).collect()}
    assert {k: (r.games, r.points) for k, r in got.items()} == points
    names = {r["pid"]: (r["fn"], r["ln"], r["pos"]) for r in table(spark, folder, "players")}
    assert all((r.fn, r.ln, r.pos) == names.get(r.pid, (None,) * 3) for r in got.values())


@pytest.mark.parametrize("which", FOLDERS)
def test_ranked_player_scores(spark, request, which):
    folder = request.getfixturevalue(which)
    stored = collections.defaultdict(list)
    for p in table(spark, folder, "players"):
        if None not in (p["fn"], p["ln"], p["pos"]):
            stored[f"{p['fn'].strip(' ')} {p['ln'].strip(' ')}", p["pos"]].append(p["pid"])
    points = {(r.pid, r.season): (r.games, r.points) for r in jobs.season_points(spark, folder).collect()}
    rows = []
    for r in jobs.rank_sheet_scan(spark, folder).collect():
        year = re.search(r"(?<!\d)\d{4}(?!\d)", r.sheet or "")
        pids = stored.get(((r.raw_name or "").strip(" "), re.sub(r"[0-9]+$", "", r.raw_pos or "")), [])
        pid = pids[0] if len(pids) == 1 else None
        season = int(year[0]) if year else None
        rows.append((r.sheet, r["rank"], r.raw_name, season, ["unknown", "matched", "ambiguous"][min(len(pids), 2)], pid,
                     *points.get((pid, season), (None, None))))
    by_sheet = collections.defaultdict(list)
    for r in rows:
        if r[-1] is not None:
            by_sheet[r[0]].append(r[-1])
    want = [(*r, None if r[-1] is None else 1 + sum(p > r[-1] for p in by_sheet[r[0]])) for r in rows]
    assert collections.Counter(map(tuple, jobs.ranked_player_scores(spark, folder).collect())) == collections.Counter(want)


@pytest.mark.parametrize("which", FOLDERS)
def test_pages_to_fetch(spark, request, which):
    folder = request.getfixturevalue(which)
    latest = {}
    for page in sorted(table(spark, folder, "raw_pages"), key=lambda p: p["fetched_at"]):
        latest[page["url"]] = page["html"] or ""
    element = {"profile": "meta", "gamelog": "stats", "splits": "stats", "advanced": "advanced_rushing_and_receiving",
               "fantasy": "player_fantasy"}
    needed = {(r.player_url, r.kind, r.season, r.url) for r in jobs.season_scope(spark, folder).collect()}
    needed |= {(r.url, "profile", None, r.url) for r in jobs.work_items_decode(spark, folder).collect()
               if re.fullmatch(r"https://www\.example\.com/players/[^/]+/[^/]+\.htm", r.url)}
    want = {r for r in needed if f'id="{element[r[1]]}"' not in latest.get(r[3], "")}
    got = [tuple(r) for r in jobs.pages_to_fetch(spark, folder).collect()]
    assert want and len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("which", FOLDERS)
def test_merge_player_ids(spark, request, tmp_path, which):
    folder, target = request.getfixturevalue(which), str(tmp_path / "merged")
    ids = {r.pid: r for r in jobs.merge_player_ids(spark, folder, target).collect()}
    games = collections.Counter(r["pid"] for r in table(spark, folder, "game_logs"))
    by_url = collections.defaultdict(list)
    for p in table(spark, folder, "players"):
        by_url[p["url"] if (p["url"] or "").strip(" ") else p["pid"]].append(p["pid"])
    for pids in by_url.values():
        best = min(pids, key=lambda pid: (-games[pid], pid))
        assert all(ids[pid].kept_pid == best and ids[pid].game_rows == games[pid] for pid in pids)
    for name in ("game_logs", "fantasy_logs"):
        want = collections.Counter()
        for row in table(spark, folder, name):
            row["pid"] = ids[row["pid"]].kept_pid if row["pid"] in ids else row["pid"]
            want[tuple(row.values())] += 1
        assert collections.Counter(tuple(r.values()) for r in table(spark, target, name)) == want
    assert {r["pid"] for r in table(spark, target, "players")} == {r.kept_pid for r in ids.values()}
    again = jobs.merge_player_ids(spark, target, str(tmp_path / "again")).collect()
    assert all(r.pid == r.kept_pid for r in again)
