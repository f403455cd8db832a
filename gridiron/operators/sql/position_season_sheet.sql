-- Season total and game scores in week order (missing weeks last), for stored players.
SELECT g.pid, g.season, p.pos, p.ln, p.fn, p.team, CAST(SUM(g.points) AS DECIMAL(12,2)) AS total,
    string_agg(CAST(g.points AS VARCHAR), ',' ORDER BY g.week_num IS NULL, g.week_num, g.game_num, g.points) AS scores
FROM (@dynasty_game_points@) g JOIN players p ON p.pid = g.pid
GROUP BY g.pid, g.season, p.pos, p.ln, p.fn, p.team
