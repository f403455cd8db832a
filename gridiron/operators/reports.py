"""Per-game report lines for quarterbacks and flex players.

Each stat group is zeroed as a whole when its gate cell is absent. Counts read
blank and a lone double quote as 0; a row with other unreadable text in a
used cell is rejected with a reason instead of being reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridiron.functions.cells import NUMBER_TEXT, count_is_bad, count_value, int_or_null, is_zero_text
from gridiron.operators.scoring import DYNASTY, ScoringRules
from gridiron.schemas import RATE_TYPE

QB_GROUPS = (
    ("pass_att", ("pass_cmp", "pass_att", "pass_yds", "pass_td", "pass_int")),
    ("rush_att", ("rush_att", "rush_yds", "rush_td")),
)
FLEX_GROUPS = (
    ("rush_att", ("rush_att", "rush_yds", "rush_td")),
    ("rec", ("targets", "rec", "rec_yds", "rec_td")),
)
ALWAYS = (("fumbles", "fumbles"), ("fumbles_lost", "fumbles_lost"), ("snaps", "offense"))


def _pct_bad(c: Column) -> Column:
    t = F.regexp_replace(F.trim(c), "%$", "")
    return c.isNotNull() & ~is_zero_text(c) & ~t.rlike(NUMBER_TEXT)


def _pct_value(c: Column) -> Column:
    t = F.regexp_replace(F.trim(c), "%$", "")
    return (F.when(c.isNull() | is_zero_text(c), F.lit(0).cast(RATE_TYPE))
            .otherwise(t.try_cast(RATE_TYPE)))


def reportable() -> Column:
    """True for rows with a team, a week and an age that reads as a number; reports skip the others."""
    return F.coalesce((F.trim("team") != "") & (F.trim("week_num") != "")
                      & F.trim("age").rlike(NUMBER_TEXT), F.lit(False))


def game_report(game_logs: DataFrame, groups) -> DataFrame:
    """Report lines with a ``reject_reason`` column (NULL for reported rows)."""
    eligible = game_logs.filter(reportable())
    out = [F.col("fn"), F.col("ln"), int_or_null("season").alias("season"), F.col("team"),
           int_or_null("week_num").alias("week"),
           F.trim("age").try_cast(RATE_TYPE).alias("age")]
    bad = []
    for gate, stats in groups:
        gate_open = F.col(gate).isNotNull()
        for s in stats:
            out.append(F.when(gate_open, F.coalesce(count_value(s), F.lit(0))).otherwise(F.lit(0))
                       .cast("int").alias(s))
            bad.append(F.when(gate_open & count_is_bad(s), F.lit(s)))
    for name, source in ALWAYS:
        out.append(F.coalesce(count_value(source), F.lit(0)).cast("int").alias(name))
        bad.append(F.when(count_is_bad(source), F.lit(source)))
    out.append(_pct_value(F.col("off_pct")).alias("snap_pct"))
    bad.append(F.when(_pct_bad(F.col("off_pct")), F.lit("off_pct")))
    bad_text = F.concat_ws(",", *bad)  # NULLs skipped: '' when every used cell reads
    out.append(F.when(bad_text != "", F.concat(F.lit("non-numeric stat: "), bad_text))
               .alias("reject_reason"))
    return eligible.select(*out)


def qb_game_report(game_logs: DataFrame) -> DataFrame:
    rows = game_report(game_logs, QB_GROUPS)
    return rows.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def flex_game_report(game_logs: DataFrame) -> DataFrame:
    rows = game_report(game_logs, FLEX_GROUPS)
    return rows.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def stat_rejects(game_logs: DataFrame, rules: ScoringRules = DYNASTY) -> DataFrame:
    """Every stored cell for which scoring or a game report leaves its row out.

    One row per distinct game-log row, job and cell: ``job, pid, season, game_num,
    column_name, value, reason``. Only rows with such a cell are compared for
    repeats, so the bulk of the table is never shuffled.
    """
    uses = [("dynasty_game_points", stat, F.col(cat.gate).isNotNull() if cat.gate else F.lit(True))
            for cat in rules.categories for stat, _ in cat.weights]
    for job, groups in (("qb_game_report", QB_GROUPS), ("flex_game_report", FLEX_GROUPS)):
        uses += [(job, stat, reportable() & F.col(gate).isNotNull()) for gate, stats in groups for stat in stats]
        uses += [(job, source, reportable()) for _, source in ALWAYS]
        uses.append((job, "off_pct", reportable()))
    faults = [F.when(used & (_pct_bad(F.col(name)) if name == "off_pct" else count_is_bad(name)), F.struct(
        F.lit(job).alias("job"), F.lit(name).alias("column_name"), F.col(name).alias("value"),
        F.lit("not a percentage" if name == "off_pct" else "not a whole number that fits an int").alias("reason")))
        for job, name, used in uses]
    rejected = game_logs.filter(F.coalesce(*faults).isNotNull()).dropDuplicates()
    return rejected.select("pid", "season", "game_num", F.explode(F.array_compact(F.array(*faults))).alias("f")).select(
        "f.job", "pid", "season", "game_num", "f.column_name", "f.value", "f.reason")


FANTASY_PREFIX = "fantasy_"


def gamelog_fantasy_join(game_logs: DataFrame, fantasy_logs: DataFrame,
                         players: DataFrame) -> DataFrame:
    """Each game-log row with its game's fantasy columns side by side.

    Rows lead with ``pid, fn, ln, season`` and the player's current team, then
    the game-log columns, then the fantasy columns prefixed ``fantasy_``. The
    fantasy table is first reduced to one row per (player, season, game
    number): a game whose distinct fantasy rows disagree keeps none and is
    marked ``ambiguous``, one with no fantasy row is ``missing``. The join is
    therefore many-to-one, so repeated game keys on both sides (as a
    placeholder id has) never multiply into all pairs.
    """
    key = ["pid", "season", "game_num"]
    stat_cols = [c for c in fantasy_logs.columns if c not in key]
    per_game = (fantasy_logs.dropDuplicates()
                .groupBy(*key)
                .agg(F.count(F.lit(1)).alias("_versions"),
                     F.first(F.struct(*stat_cols)).alias("_f")))
    fantasy = per_game.select(
        *[F.col(k).alias(f"_{k}") for k in key], "_versions",
        *[F.when(F.col("_versions") == 1, F.col(f"_f.{c}")).alias(FANTASY_PREFIX + c)
          for c in stat_cols])
    cond = [F.col(k) == F.col(f"_{k}") for k in key]
    joined = game_logs.join(fantasy, cond[0] & cond[1] & cond[2], "left")
    current = players.select(F.col("pid").alias("_player"), F.col("team").alias("curr_team"))
    joined = joined.join(current, F.col("pid") == F.col("_player"), "left")
    log_cols = [c for c in game_logs.columns if c not in ("pid", "fn", "ln", "season")]
    status = (F.when(F.col("_versions").isNull(), F.lit("missing"))
              .when(F.col("_versions") > 1, F.lit("ambiguous")).otherwise(F.lit("matched")))
    return joined.select("pid", "fn", "ln", "season", "curr_team", *log_cols,
                         *[FANTASY_PREFIX + c for c in stat_cols], status.alias("fantasy_status"))
