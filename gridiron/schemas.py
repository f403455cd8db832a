"""Fixed column layouts of the stored tables.

The site names its cells with ``data-stat`` attributes; the stored tables keep
those names, in these orders, all as text.
"""

from __future__ import annotations

# Player dimension, in stored order.
PLAYER_COLUMNS = ["pid", "fn", "ln", "pos", "team", "age", "url"]

# Stored game-log layout (60 columns): identity, game, receiving, rushing,
# passing, returns, scoring, fumbles, snaps, status.
GAMELOG_COLUMNS = [
    "pid", "fn", "ln", "season",
    "ranker", "game_date", "game_num", "week_num", "age", "team", "game_location", "opp",
    "game_result", "gs",
    "targets", "rec", "rec_yds", "rec_yds_per_rec", "rec_td", "catch_pct", "rec_yds_per_tgt",
    "rush_att", "rush_yds", "rush_yds_per_att", "rush_td",
    "pass_cmp", "pass_att", "pass_cmp_perc", "pass_yds", "pass_td", "pass_int", "pass_rating",
    "pass_sacked", "pass_sacked_yds", "pass_yds_per_att", "pass_adj_yds_per_att",
    "kick_ret", "kick_ret_yds", "kick_ret_yds_per_ret", "kick_ret_td",
    "punt_ret", "punt_ret_yds", "punt_ret_yds_per_ret", "punt_ret_td",
    "two_pt_md", "all_td", "scoring",
    "fumbles", "fumbles_lost", "fumbles_rec", "fumbles_rec_yds", "fumbles_rec_td",
    "offense", "off_pct", "defense", "def_pct", "special_teams", "st_pct",
    "status", "reason",
]

# Stored fantasy layout (44 columns): identity, game, totals, totals inside
# the opponent's 10, snaps, the site's point totals and our dynasty points.
_FANTASY_TOTALS = ["pass_cmp", "pass_att", "pass_yds", "pass_td", "rush_att", "rush_yds",
                   "rush_td", "targets", "rec", "rec_yds", "rec_td"]
FANTASY_COLUMNS = (
    ["pid", "fn", "ln", "season",
     "ranker", "game_num", "game_date", "team", "game_location", "opp", "game_result",
     "starter_pos"]
    + _FANTASY_TOTALS
    + [f"{c}_in_10" for c in _FANTASY_TOTALS]
    + ["offense", "off_pct", "defense", "def_pct", "special_teams", "st_pct",
       "fantasy_points", "draftkings_points", "fanduel_points", "dynasty_points"]
)

# Stored advanced rushing and receiving layout (39 columns), in the site's names.
ADV_RUSH_REC_COLUMNS = (
    "pid fn ln season ranker game_date game_num week_num age team game_location opp game_result "
    "targets rec rec_yds rec_td rec_first_down rec_air_yds rec_air_yds_per_rec rec_yac rec_yac_per_rec "
    "rec_adot rec_broken_tackles rec_broken_tackles_per_rec rec_drops rec_drop_pct rec_target_int "
    "rec_pass_rating "
    "rush_att rush_yds rush_td rush_first_down rush_yds_before_contact rush_yds_bc_per_rush rush_yac "
    "rush_yac_per_rush rush_broken_tackles rush_broken_tackles_per_rush"
).split()

# Stored advanced passing layout (37 columns), in the site's names.
ADV_PASSING_COLUMNS = (
    "pid fn ln season ranker game_date game_num week_num age team game_location opp game_result "
    "pass_cmp pass_att pass_yds pass_first_down pass_first_down_pct pass_target_yds pass_tgt_yds_per_att "
    "pass_air_yds pass_air_yds_per_cmp pass_air_yds_per_att pass_yac pass_yac_per_cmp "
    "pass_drops pass_drop_pct pass_poor_throws pass_poor_throw_pct "
    "pass_sacked pass_blitzed pass_hurried pass_hits pass_pressured pass_pressured_pct "
    "rush_scrambles rush_scrambles_yds_per_att"
).split()

# Stored split layout (60 columns, the same for every split family), plus the
# family each row belongs to and its target table name.
SPLIT_STAT_COLUMNS = (
    "pid fn ln season split_id split_type split_value g wins losses ties "
    "targets rec rec_yds rec_yds_per_rec rec_td rec_first_down catch_pct rec_yds_per_tgt rec_per_g "
    "rec_yds_per_g "
    "rush_att rush_yds rush_yds_per_att rush_td rush_first_down rush_att_per_g rush_yds_per_g "
    "pass_cmp pass_att pass_inc pass_cmp_perc pass_yds pass_td pass_first_down pass_int pass_rating "
    "pass_sacked pass_sacked_yds pass_yds_per_att pass_adj_yds_per_att pass_att_per_g pass_yds_per_g "
    "kick_ret kick_ret_yds kick_ret_yds_per_ret kick_ret_td "
    "punt_ret punt_ret_yds punt_ret_yds_per_ret punt_ret_td "
    "two_pt_md all_td scoring fumbles fumbles_lost fumbles_forced fumbles_rec fumbles_rec_yds fumbles_rec_td"
).split()
SPLIT_TABLE_COLUMNS = SPLIT_STAT_COLUMNS + ["split_family", "table_name"]

# Typed game row: output name -> (stored column, type). Integers are counts,
# decimals are rates, percentages (with the % removed) and age.
TYPED_GAMELOG_FIELDS = [
    ("date", "game_date", "date"),
    ("away", "game_location", "away"),
    ("team", "team", "string"),
    ("opp", "opp", "string"),
    ("game_res", "game_result", "string"),
    ("game_num", "game_num", "int"),
    ("week_num", "week_num", "int"),
    ("rec_tgt", "targets", "int"),
    ("recs", "rec", "int"),
    ("rec_yds", "rec_yds", "int"),
    ("rec_td", "rec_td", "int"),
    ("ru_att", "rush_att", "int"),
    ("ru_yds", "rush_yds", "int"),
    ("ru_td", "rush_td", "int"),
    ("pa_comp", "pass_cmp", "int"),
    ("pa_att", "pass_att", "int"),
    ("pa_yds", "pass_yds", "int"),
    ("pa_td", "pass_td", "int"),
    ("pa_int", "pass_int", "int"),
    ("pa_sack", "pass_sacked", "int"),
    ("punt_ret", "punt_ret", "int"),
    ("punt_ret_yds", "punt_ret_yds", "int"),
    ("punt_ret_tds", "punt_ret_td", "int"),
    ("fum", "fumbles", "int"),
    ("fum_lost", "fumbles_lost", "int"),
    ("off_snap_cnt", "offense", "int"),
    ("st_snap_cnt", "special_teams", "int"),
    ("yds_per_rec", "rec_yds_per_rec", "decimal"),
    ("yds_per_tgt", "rec_yds_per_tgt", "decimal"),
    ("yds_per_att", "rush_yds_per_att", "decimal"),
    ("pa_yds_per_att", "pass_yds_per_att", "decimal"),
    ("punt_yds_per_ret", "punt_ret_yds_per_ret", "decimal"),
    ("age", "age", "decimal"),
    ("catch_percent", "catch_pct", "decimal"),
    ("comp_perc", "pass_cmp_perc", "decimal"),
    ("pa_rate", "pass_rating", "decimal"),
    ("off_snap_per", "off_pct", "decimal"),
    ("st_snap_per", "st_pct", "decimal"),
]

POINTS_TYPE = "decimal(12,2)"
RATE_TYPE = "decimal(9,3)"
