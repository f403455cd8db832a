-- Valid game dates and their football season (October onward is that year's season).
SELECT DISTINCT game_date, CAST(CASE WHEN month(d) > 9 THEN year(d) ELSE year(d) - 1 END AS INTEGER) AS season
FROM (SELECT game_date, CAST(TRY_STRPTIME(game_date, '%Y-%m-%d') AS DATE) AS d FROM game_logs
      WHERE regexp_full_match(game_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
WHERE d IS NOT NULL
