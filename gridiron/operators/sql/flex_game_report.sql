-- Flex line of every reportable game-log row.
SELECT
    fn,
    ln,
    TRY_CAST(trim(season) AS INTEGER) AS season,
    team,
    TRY_CAST(trim(week_num) AS INTEGER) AS week,
    TRY_CAST(trim(age) AS DECIMAL(9,3)) AS age,
    CASE WHEN rush_att IS NULL THEN 0 ELSE CASE WHEN rush_att IS NULL OR trim(rush_att) = '' OR rush_att = '"' THEN 0 WHEN regexp_full_match(trim(rush_att), '[+-]?[0-9]+') THEN TRY_CAST(trim(rush_att) AS INTEGER) END END AS rush_att,
    CASE WHEN rush_att IS NULL THEN 0 ELSE CASE WHEN rush_yds IS NULL OR trim(rush_yds) = '' OR rush_yds = '"' THEN 0 WHEN regexp_full_match(trim(rush_yds), '[+-]?[0-9]+') THEN TRY_CAST(trim(rush_yds) AS INTEGER) END END AS rush_yds,
    CASE WHEN rush_att IS NULL THEN 0 ELSE CASE WHEN rush_td IS NULL OR trim(rush_td) = '' OR rush_td = '"' THEN 0 WHEN regexp_full_match(trim(rush_td), '[+-]?[0-9]+') THEN TRY_CAST(trim(rush_td) AS INTEGER) END END AS rush_td,
    CASE WHEN rec IS NULL THEN 0 ELSE CASE WHEN targets IS NULL OR trim(targets) = '' OR targets = '"' THEN 0 WHEN regexp_full_match(trim(targets), '[+-]?[0-9]+') THEN TRY_CAST(trim(targets) AS INTEGER) END END AS targets,
    CASE WHEN rec IS NULL THEN 0 ELSE CASE WHEN rec IS NULL OR trim(rec) = '' OR rec = '"' THEN 0 WHEN regexp_full_match(trim(rec), '[+-]?[0-9]+') THEN TRY_CAST(trim(rec) AS INTEGER) END END AS rec,
    CASE WHEN rec IS NULL THEN 0 ELSE CASE WHEN rec_yds IS NULL OR trim(rec_yds) = '' OR rec_yds = '"' THEN 0 WHEN regexp_full_match(trim(rec_yds), '[+-]?[0-9]+') THEN TRY_CAST(trim(rec_yds) AS INTEGER) END END AS rec_yds,
    CASE WHEN rec IS NULL THEN 0 ELSE CASE WHEN rec_td IS NULL OR trim(rec_td) = '' OR rec_td = '"' THEN 0 WHEN regexp_full_match(trim(rec_td), '[+-]?[0-9]+') THEN TRY_CAST(trim(rec_td) AS INTEGER) END END AS rec_td,
    CASE WHEN fumbles IS NULL OR trim(fumbles) = '' OR fumbles = '"' THEN 0 WHEN regexp_full_match(trim(fumbles), '[+-]?[0-9]+') THEN TRY_CAST(trim(fumbles) AS INTEGER) END AS fumbles,
    CASE WHEN fumbles_lost IS NULL OR trim(fumbles_lost) = '' OR fumbles_lost = '"' THEN 0 WHEN regexp_full_match(trim(fumbles_lost), '[+-]?[0-9]+') THEN TRY_CAST(trim(fumbles_lost) AS INTEGER) END AS fumbles_lost,
    CASE WHEN offense IS NULL OR trim(offense) = '' OR offense = '"' THEN 0 WHEN regexp_full_match(trim(offense), '[+-]?[0-9]+') THEN TRY_CAST(trim(offense) AS INTEGER) END AS snaps,
    CASE WHEN off_pct IS NULL OR trim(off_pct) = '' OR off_pct = '"' THEN 0 ELSE TRY_CAST(regexp_replace(trim(off_pct), '%$', '') AS DECIMAL(9,3)) END AS snap_pct
FROM game_logs
WHERE team IS NOT NULL AND trim(team) <> ''
  AND week_num IS NOT NULL AND trim(week_num) <> ''
  AND regexp_full_match(trim(age), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  AND (rush_att IS NULL OR (rush_att IS NULL OR trim(rush_att) = '' OR rush_att = '"' OR regexp_full_match(trim(rush_att), '[+-]?[0-9]+')))
  AND (rush_att IS NULL OR (rush_yds IS NULL OR trim(rush_yds) = '' OR rush_yds = '"' OR regexp_full_match(trim(rush_yds), '[+-]?[0-9]+')))
  AND (rush_att IS NULL OR (rush_td IS NULL OR trim(rush_td) = '' OR rush_td = '"' OR regexp_full_match(trim(rush_td), '[+-]?[0-9]+')))
  AND (rec IS NULL OR (targets IS NULL OR trim(targets) = '' OR targets = '"' OR regexp_full_match(trim(targets), '[+-]?[0-9]+')))
  AND (rec IS NULL OR (rec IS NULL OR trim(rec) = '' OR rec = '"' OR regexp_full_match(trim(rec), '[+-]?[0-9]+')))
  AND (rec IS NULL OR (rec_yds IS NULL OR trim(rec_yds) = '' OR rec_yds = '"' OR regexp_full_match(trim(rec_yds), '[+-]?[0-9]+')))
  AND (rec IS NULL OR (rec_td IS NULL OR trim(rec_td) = '' OR rec_td = '"' OR regexp_full_match(trim(rec_td), '[+-]?[0-9]+')))
  AND (fumbles IS NULL OR trim(fumbles) = '' OR fumbles = '"' OR regexp_full_match(trim(fumbles), '[+-]?[0-9]+'))
  AND (fumbles_lost IS NULL OR trim(fumbles_lost) = '' OR fumbles_lost = '"' OR regexp_full_match(trim(fumbles_lost), '[+-]?[0-9]+'))
  AND (offense IS NULL OR trim(offense) = '' OR offense = '"' OR regexp_full_match(trim(offense), '[+-]?[0-9]+'))
  AND (off_pct IS NULL OR trim(off_pct) = '' OR off_pct = '"' OR regexp_full_match(regexp_replace(trim(off_pct), '%$', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
