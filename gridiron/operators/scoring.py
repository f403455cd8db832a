"""League scoring rules compiled to Column expressions.

Rules are plain data: categories of weighted stats, each optionally opened by
a gate column, plus per-position weight overrides. ``compile`` turns a rule
set into decimal expressions, so points are exact to the cent and the whole
calculation stays inside generated code. No Python runs per row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.functions.cells import count_is_bad, count_value, int_or_null, row_fingerprint
from gridiron.schemas import POINTS_TYPE

PRESENT = "present"    # the gate is open when its cell exists (even blank)
POSITIVE = "positive"  # the gate is open when its count is above zero


@dataclass(frozen=True)
class Category:
    name: str
    weights: tuple[tuple[str, Decimal], ...]
    gate: str | None = None
    gate_rule: str = PRESENT


@dataclass(frozen=True)
class ScoringRules:
    name: str
    categories: tuple[Category, ...]
    # (stat, position) -> weight replacing the category weight for that position
    position_weights: dict[tuple[str, str], Decimal] = field(default_factory=dict)

    def category(self, name: str) -> Category:
        return next(c for c in self.categories if c.name == name)

    def only(self, *names: str) -> "ScoringRules":
        return ScoringRules(self.name, tuple(c for c in self.categories if c.name in names),
                            self.position_weights)


D = Decimal

# Dynasty league: gates are the presence of the attempt/catch cell; tight ends
# earn two points per catch; lost fumbles also count as fumbles.
DYNASTY = ScoringRules(
    name="dynasty",
    categories=(
        Category("pass", (("pass_yds", D("0.04")), ("pass_td", D("4")), ("pass_int", D("-1"))),
                 gate="pass_att"),
        Category("rush", (("rush_yds", D("0.1")), ("rush_td", D("6"))), gate="rush_att"),
        Category("rec", (("rec", D("1")), ("rec_yds", D("0.1")), ("rec_td", D("6"))), gate="rec"),
        Category("misc", (("fumbles", D("-1")), ("fumbles_lost", D("-2")), ("two_pt_md", D("2")),
                          ("kick_ret_td", D("6")), ("punt_ret_td", D("6")))),
    ),
    position_weights={("rec", "TE"): D("2")},
)

# FanDuel: a category counts when its gate count is above zero; half a point
# per catch; lost fumbles cost two.
FANDUEL = ScoringRules(
    name="fanduel",
    categories=(
        Category("pass", (("pass_yds", D("0.04")), ("pass_td", D("4")), ("pass_int", D("-1"))),
                 gate="pass_cmp", gate_rule=POSITIVE),
        Category("rush", (("rush_yds", D("0.1")), ("rush_td", D("6"))),
                 gate="rush_att", gate_rule=POSITIVE),
        Category("rec", (("rec", D("0.5")), ("rec_yds", D("0.1")), ("rec_td", D("6"))),
                 gate="rec", gate_rule=POSITIVE),
        Category("misc", (("fumbles_lost", D("-2")),)),
    ),
)


def _lit(d: Decimal) -> Column:
    return F.lit(d)


def compile_rules(rules: ScoringRules, value: Callable[[str], Column],
                  bad: Callable[[str], Column] | None = None,
                  position: Column | None = None) -> tuple[dict[str, Column], Column]:
    """Per-category point expressions and the comma-joined unreadable used columns.

    ``value(stat)`` gives a stat as a decimal with absent read as 0; ``bad(stat)``
    is true where a used cell cannot be read. A closed gate scores 0 and uses
    none of its cells.
    """
    points: dict[str, Column] = {}
    bad_names: list[Column] = []
    for cat in rules.categories:
        terms = []
        for stat, weight in cat.weights:
            w = _lit(weight)
            if position is not None:
                for (p_stat, pos), p_weight in rules.position_weights.items():
                    if p_stat == stat:
                        w = F.when(position == F.lit(pos), _lit(p_weight)).otherwise(w)
            terms.append(value(stat) * w)
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        if cat.gate is None:
            gate_open = F.lit(True)
        elif cat.gate_rule == PRESENT:
            gate_open = F.col(cat.gate).isNotNull()
        else:
            gate_open = F.coalesce(value(cat.gate), F.lit(0)) > 0
        points[cat.name] = F.when(gate_open, total).otherwise(F.lit(D("0"))).cast(POINTS_TYPE)
        if bad is not None:
            for stat, _ in cat.weights:
                bad_names.append(F.when(gate_open & bad(stat), F.lit(stat)))
    # concat_ws skips NULLs, so this is the comma-joined list of unreadable used
    # cells ('' when there is none), computed without a higher-order function.
    bad_text = F.concat_ws(",", *bad_names) if bad_names else F.lit("")
    return points, bad_text


def _text_value(stat: str) -> Column:
    return F.coalesce(count_value(F.col(stat)), F.lit(0).cast("decimal(20,0)"))


def _text_bad(stat: str) -> Column:
    return count_is_bad(F.col(stat))


def distinct_rows(game_logs: DataFrame, used: set[str]) -> DataFrame:
    """The ``used`` columns of every distinct row.

    Rows are told apart by a fingerprint of all their columns, so that only the used
    ones and the fingerprint are shuffled.
    """
    row = row_fingerprint(*(F.col(name) for name in game_logs.columns))
    return game_logs.select(*sorted(used), row.alias("_row")).dropDuplicates().drop("_row")


def score_game_logs(game_logs: DataFrame, players: DataFrame | None,
                    rules: ScoringRules = DYNASTY, carry: tuple[str, ...] = ()) -> DataFrame:
    """Score every distinct stored game-log row.

    Rows equal in all columns count once. Returns ``pid, season, game_num,
    week_num``, one ``<category>_pts`` column per category, ``points``,
    ``reject_reason`` (NULL for rows that scored; otherwise the unreadable
    used cells) and the stored columns named by ``carry``. Position weights use
    the player's stored position.
    """
    stats = {stat for cat in rules.categories for stat, _ in cat.weights}
    gates = {cat.gate for cat in rules.categories if cat.gate}
    rows = distinct_rows(game_logs, {"pid", "season", "game_num", "week_num", *stats, *gates, *carry})
    position = None
    if rules.position_weights and players is not None:
        rows = rows.join(players.select("pid", F.col("pos").alias("_player_pos")), "pid", "left")
        position = F.col("_player_pos")
    points, bad = compile_rules(rules, _text_value, _text_bad, position)
    total = None
    for cat in rules.categories:
        total = points[cat.name] if total is None else total + points[cat.name]
    return rows.select(
        "pid",
        int_or_null("season").alias("season"),
        int_or_null("game_num").alias("game_num"),
        int_or_null("week_num").alias("week_num"),
        *[points[c.name].alias(f"{c.name}_pts") for c in rules.categories],
        total.cast(POINTS_TYPE).alias("points"),
        F.when(bad != "", F.concat(F.lit("non-numeric stat: "), bad))
        .alias("reject_reason"),
        *carry,
    )


def scored_games(game_logs: DataFrame, players: DataFrame,
                 rules: ScoringRules = DYNASTY, carry: tuple[str, ...] = ()) -> DataFrame:
    """Game points of the rows that scored (rejected rows left out)."""
    return (score_game_logs(game_logs, players, rules, carry)
            .filter(F.col("reject_reason").isNull())
            .drop("reject_reason"))


def category_points(game_logs: DataFrame, players: DataFrame | None, category: str,
                    rules: ScoringRules = DYNASTY) -> DataFrame:
    """One category's points per distinct game-log row; rows rejected by its cells are left out."""
    scored = score_game_logs(game_logs, players, rules.only(category))
    return (scored.filter(F.col("reject_reason").isNull())
            .select("pid", "season", "game_num", f"{category}_pts"))


def box_score_points(box_scores: DataFrame, rules: ScoringRules = FANDUEL) -> DataFrame:
    """Points of every typed box-score line (repeats kept); NULL counts are 0."""
    def value(stat: str) -> Column:
        return F.coalesce(F.col(stat), F.lit(0)).cast("decimal(20,0)")

    points, _ = compile_rules(rules, value)
    total = None
    for cat in rules.categories:
        total = points[cat.name] if total is None else total + points[cat.name]
    return box_scores.select("pid", "season", "game_num", total.cast(POINTS_TYPE).alias("points"))


# Defense: points allowed bands (upper bound inclusive, points), then weighted counts.
POINTS_ALLOWED_BANDS = ((0, D("10")), (6, D("7")), (13, D("4")), (20, D("1")), (27, D("0")),
                        (34, D("-1")))
POINTS_ALLOWED_BEYOND = D("-4")
DEFENSE_WEIGHTS = (
    ("sacks", D("1")),
    ("blocked_kicks", D("2")),
    ("safeties", D("2")),
    ("extra_point_returns", D("2")),
    ("fumble_recoveries", D("2")),
    ("interceptions", D("2")),
    ("return_tds", D("6")),
    ("blocked_return_tds", D("6")),
    ("fumble_return_tds", D("6")),
)


def defense_points(team_games: DataFrame) -> DataFrame:
    """Points of every team-defense game (repeats kept); NULL counts are 0."""
    allowed = F.col("points_allowed")
    band = F.when(allowed.isNull(), _lit(D("0")))
    for upper, pts in POINTS_ALLOWED_BANDS:
        band = band.when(allowed <= upper, _lit(pts))
    band = band.otherwise(_lit(POINTS_ALLOWED_BEYOND))
    total = band
    for stat, weight in DEFENSE_WEIGHTS:
        total = total + F.coalesce(F.col(stat), F.lit(0)).cast("decimal(20,0)") * _lit(weight)
    return team_games.select("team", "season", "week_num", total.cast(POINTS_TYPE).alias("points"))
