"""Properties: scoring agrees with a plain-Python scorer on random rows with
odd cells, and results do not depend on the number of shuffle partitions."""

import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridiron import jobs
from gridiron.operators import scoring
from gridiron.schemas import GAMELOG_COLUMNS

# Cell texts: absent, blank, lone quote, signed/padded integers, and junk.
CELL = st.one_of(st.none(), st.sampled_from(["", '"', " ", "--", "n/a", "1,0", "12 ", "+3", "-7", "0"]),
                 st.integers(-50, 400).map(str))
STATS = ["pass_att", "pass_yds", "pass_td", "pass_int", "rush_att", "rush_yds", "rush_td", "rec",
         "rec_yds", "rec_td", "fumbles", "fumbles_lost", "two_pt_md", "kick_ret_td", "punt_ret_td"]
WEIGHTS = {"pass": {"pass_yds": "0.04", "pass_td": "4", "pass_int": "-1"},
           "rush": {"rush_yds": "0.1", "rush_td": "6"},
           "rec": {"rec": "1", "rec_yds": "0.1", "rec_td": "6"},
           "misc": {"fumbles": "-1", "fumbles_lost": "-2", "two_pt_md": "2", "kick_ret_td": "6",
                    "punt_ret_td": "6"}}
GATES = {"pass": "pass_att", "rush": "rush_att", "rec": "rec", "misc": None}


def python_points(row, pos):
    """Dynasty points of one row, or None when a used cell is unreadable."""
    total = Decimal(0)
    for cat, weights in WEIGHTS.items():
        gate = GATES[cat]
        if gate is not None and row[gate] is None:
            continue
        for stat, w in weights.items():
            text = row[stat]
            if text is None or text.strip() == "" or text == '"':
                value = 0
            else:
                t = text.strip()
                if not re.fullmatch(r"[+-]?[0-9]+", t):
                    return None
                value = int(t)
            weight = Decimal(w)
            if stat == "rec" and pos == "TE":
                weight = Decimal(2)
            total += weight * value
    return total.quantize(Decimal("0.01"))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.fixed_dictionaries({s: CELL for s in STATS}), min_size=1, max_size=25),
       st.sampled_from(["TE", "WR", None]))
def test_scoring_matches_python(spark, rows, pos):
    full = []
    for i, r in enumerate(rows):
        base = dict.fromkeys(GAMELOG_COLUMNS)
        base.update(pid="p", season="2023", game_num=str(i + 1), week_num=str(i + 1))
        base.update(r)
        full.append(tuple(base[c] for c in GAMELOG_COLUMNS))
    logs = spark.createDataFrame(full, ", ".join(f"{c} string" for c in GAMELOG_COLUMNS))
    players = spark.createDataFrame([("p", pos)], "pid string, pos string")
    got = {r.game_num: r.points for r in scoring.scored_games(logs, players).collect()}
    want = {}
    for i, r in enumerate(rows):
        pts = python_points(r, pos)
        if pts is not None:
            want[i + 1] = pts
    assert got == want


def test_results_do_not_depend_on_partition_count(spark, odd):
    def run(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            return {name: sorted((tuple(r) for r in getattr(jobs, name)(spark, odd).collect()), key=repr)
                    for name in ("season_points", "gamelog_extract", "splits_extract", "lineup_total")}
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert run(1) == run(13)
