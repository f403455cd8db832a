-- Dynasty points per distinct game-log row with readable used stats.
-- Parsed counts of every distinct game-log row: absent, blank or a lone
-- double quote read as 0, signed integers as themselves, anything else NULL.
WITH d AS (SELECT DISTINCT * FROM game_logs),
n AS (
    SELECT d.pid, TRY_CAST(d.season AS INTEGER) AS season,
        TRY_CAST(trim(d.game_num) AS INTEGER) AS game_num,
        TRY_CAST(trim(d.week_num) AS INTEGER) AS week_num,
        d.pass_att IS NOT NULL AS g_pass, d.rush_att IS NOT NULL AS g_rush, d.rec IS NOT NULL AS g_rec,
        coalesce(p.pos = 'TE', false) AS is_te,
        CASE WHEN d.pass_yds IS NULL OR trim(d.pass_yds) = '' OR d.pass_yds = '"' THEN 0
             WHEN regexp_full_match(trim(d.pass_yds), '[+-]?[0-9]+') THEN CAST(trim(d.pass_yds) AS DECIMAL(20,0)) END AS pass_yds,
        CASE WHEN d.pass_td IS NULL OR trim(d.pass_td) = '' OR d.pass_td = '"' THEN 0
             WHEN regexp_full_match(trim(d.pass_td), '[+-]?[0-9]+') THEN CAST(trim(d.pass_td) AS DECIMAL(20,0)) END AS pass_td,
        CASE WHEN d.pass_int IS NULL OR trim(d.pass_int) = '' OR d.pass_int = '"' THEN 0
             WHEN regexp_full_match(trim(d.pass_int), '[+-]?[0-9]+') THEN CAST(trim(d.pass_int) AS DECIMAL(20,0)) END AS pass_int,
        CASE WHEN d.rush_yds IS NULL OR trim(d.rush_yds) = '' OR d.rush_yds = '"' THEN 0
             WHEN regexp_full_match(trim(d.rush_yds), '[+-]?[0-9]+') THEN CAST(trim(d.rush_yds) AS DECIMAL(20,0)) END AS rush_yds,
        CASE WHEN d.rush_td IS NULL OR trim(d.rush_td) = '' OR d.rush_td = '"' THEN 0
             WHEN regexp_full_match(trim(d.rush_td), '[+-]?[0-9]+') THEN CAST(trim(d.rush_td) AS DECIMAL(20,0)) END AS rush_td,
        CASE WHEN d.rec IS NULL OR trim(d.rec) = '' OR d.rec = '"' THEN 0
             WHEN regexp_full_match(trim(d.rec), '[+-]?[0-9]+') THEN CAST(trim(d.rec) AS DECIMAL(20,0)) END AS rec,
        CASE WHEN d.rec_yds IS NULL OR trim(d.rec_yds) = '' OR d.rec_yds = '"' THEN 0
             WHEN regexp_full_match(trim(d.rec_yds), '[+-]?[0-9]+') THEN CAST(trim(d.rec_yds) AS DECIMAL(20,0)) END AS rec_yds,
        CASE WHEN d.rec_td IS NULL OR trim(d.rec_td) = '' OR d.rec_td = '"' THEN 0
             WHEN regexp_full_match(trim(d.rec_td), '[+-]?[0-9]+') THEN CAST(trim(d.rec_td) AS DECIMAL(20,0)) END AS rec_td,
        CASE WHEN d.fumbles IS NULL OR trim(d.fumbles) = '' OR d.fumbles = '"' THEN 0
             WHEN regexp_full_match(trim(d.fumbles), '[+-]?[0-9]+') THEN CAST(trim(d.fumbles) AS DECIMAL(20,0)) END AS fumbles,
        CASE WHEN d.fumbles_lost IS NULL OR trim(d.fumbles_lost) = '' OR d.fumbles_lost = '"' THEN 0
             WHEN regexp_full_match(trim(d.fumbles_lost), '[+-]?[0-9]+') THEN CAST(trim(d.fumbles_lost) AS DECIMAL(20,0)) END AS fumbles_lost,
        CASE WHEN d.two_pt_md IS NULL OR trim(d.two_pt_md) = '' OR d.two_pt_md = '"' THEN 0
             WHEN regexp_full_match(trim(d.two_pt_md), '[+-]?[0-9]+') THEN CAST(trim(d.two_pt_md) AS DECIMAL(20,0)) END AS two_pt_md,
        CASE WHEN d.kick_ret_td IS NULL OR trim(d.kick_ret_td) = '' OR d.kick_ret_td = '"' THEN 0
             WHEN regexp_full_match(trim(d.kick_ret_td), '[+-]?[0-9]+') THEN CAST(trim(d.kick_ret_td) AS DECIMAL(20,0)) END AS kick_ret_td,
        CASE WHEN d.punt_ret_td IS NULL OR trim(d.punt_ret_td) = '' OR d.punt_ret_td = '"' THEN 0
             WHEN regexp_full_match(trim(d.punt_ret_td), '[+-]?[0-9]+') THEN CAST(trim(d.punt_ret_td) AS DECIMAL(20,0)) END AS punt_ret_td
    FROM d LEFT JOIN players p ON p.pid = d.pid
)
SELECT pid, season, game_num, week_num,
    CAST((CASE WHEN g_pass THEN 0.04 * pass_yds + 4 * pass_td - 1 * pass_int ELSE 0 END)
       + (CASE WHEN g_rush THEN 0.1 * rush_yds + 6 * rush_td ELSE 0 END)
       + (CASE WHEN g_rec THEN (CASE WHEN is_te THEN 2 ELSE 1 END) * rec + 0.1 * rec_yds + 6 * rec_td ELSE 0 END)
       + (-1 * fumbles - 2 * fumbles_lost + 2 * two_pt_md + 6 * kick_ret_td + 6 * punt_ret_td) AS DECIMAL(12,2)) AS points
FROM n
WHERE NOT (g_pass AND (pass_yds IS NULL OR pass_td IS NULL OR pass_int IS NULL))
  AND NOT (g_rush AND (rush_yds IS NULL OR rush_td IS NULL))
  AND NOT (g_rec AND (rec IS NULL OR rec_yds IS NULL OR rec_td IS NULL))
  AND fumbles IS NOT NULL AND fumbles_lost IS NOT NULL AND two_pt_md IS NOT NULL AND kick_ret_td IS NOT NULL AND punt_ret_td IS NOT NULL
