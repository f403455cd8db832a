-- Fantasy rows with dynasty points of the same game (NULL when none or conflicting).
WITH g AS (
    SELECT pid, season, game_num, CASE WHEN min(points) = max(points) THEN min(points) END AS pts
    FROM (@dynasty_game_points@) s GROUP BY pid, season, game_num
)
SELECT
    f.pid,
    f.fn,
    f.ln,
    f.season,
    f.ranker,
    f.game_num,
    f.game_date,
    f.team,
    f.game_location,
    f.opp,
    f.game_result,
    f.starter_pos,
    f.pass_cmp,
    f.pass_att,
    f.pass_yds,
    f.pass_td,
    f.rush_att,
    f.rush_yds,
    f.rush_td,
    f.targets,
    f.rec,
    f.rec_yds,
    f.rec_td,
    f.pass_cmp_in_10,
    f.pass_att_in_10,
    f.pass_yds_in_10,
    f.pass_td_in_10,
    f.rush_att_in_10,
    f.rush_yds_in_10,
    f.rush_td_in_10,
    f.targets_in_10,
    f.rec_in_10,
    f.rec_yds_in_10,
    f.rec_td_in_10,
    f.offense,
    f.off_pct,
    f.defense,
    f.def_pct,
    f.special_teams,
    f.st_pct,
    f.fantasy_points,
    f.draftkings_points,
    f.fanduel_points,
    CAST(g.pts AS VARCHAR) AS dynasty_points
FROM fantasy_logs f LEFT JOIN g ON g.pid = f.pid
    AND g.season = TRY_CAST(trim(f.season) AS INTEGER) AND g.game_num = TRY_CAST(trim(f.game_num) AS INTEGER)
