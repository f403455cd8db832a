-- Sorted distinct non-blank teams per player and season.
SELECT pid, CAST(season AS INTEGER) AS season,
    coalesce(list_sort(list_distinct(list(team) FILTER (WHERE trim(team) <> ''))), CAST([] AS VARCHAR[])) AS teams
FROM game_logs
GROUP BY pid, season
