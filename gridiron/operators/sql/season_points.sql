-- Games and summed dynasty points per player and season.
SELECT pid, season, COUNT(*) AS games, CAST(SUM(points) AS DECIMAL(12,2)) AS points
FROM (@dynasty_game_points@) g
GROUP BY pid, season
