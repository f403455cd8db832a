-- Team-defense points per game row.
SELECT team, season, week_num, CAST(
      CASE WHEN points_allowed IS NULL THEN 0
           WHEN points_allowed <= 0 THEN 10 WHEN points_allowed <= 6 THEN 7
           WHEN points_allowed <= 13 THEN 4 WHEN points_allowed <= 20 THEN 1
           WHEN points_allowed <= 27 THEN 0 WHEN points_allowed <= 34 THEN -1 ELSE -4 END
    + coalesce(sacks, 0)
    + 2 * (coalesce(blocked_kicks, 0) + coalesce(safeties, 0) + coalesce(extra_point_returns, 0)
           + coalesce(fumble_recoveries, 0) + coalesce(interceptions, 0))
    + 6 * (coalesce(return_tds, 0) + coalesce(blocked_return_tds, 0) + coalesce(fumble_return_tds, 0))
    AS DECIMAL(12,2)) AS points
FROM team_games
