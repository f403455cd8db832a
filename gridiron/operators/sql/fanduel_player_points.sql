-- FanDuel points of every box-score line; NULL counts are 0.
SELECT pid, season, game_num, CAST(
      CASE WHEN coalesce(pass_cmp, 0) > 0 THEN 0.04 * coalesce(pass_yds, 0) + 4 * coalesce(pass_td, 0) - coalesce(pass_int, 0) ELSE 0 END
    + CASE WHEN coalesce(rush_att, 0) > 0 THEN 0.1 * coalesce(rush_yds, 0) + 6 * coalesce(rush_td, 0) ELSE 0 END
    + CASE WHEN coalesce(rec, 0) > 0 THEN 0.5 * coalesce(rec, 0) + 0.1 * coalesce(rec_yds, 0) + 6 * coalesce(rec_td, 0) ELSE 0 END
    - 2 * coalesce(fumbles_lost, 0) AS DECIMAL(12,2)) AS points
FROM box_scores
