-- Season total beside weeks 1 to 16 of dynasty points, for stored players.
SELECT p.ln, p.fn, p.pos, g.season, p.team, CAST(SUM(g.points) AS DECIMAL(12,2)) AS total,
    CAST(coalesce(SUM(CASE WHEN g.week_num = 1 THEN g.points END), 0) AS DECIMAL(12,2)) AS week_1,
    CAST(coalesce(SUM(CASE WHEN g.week_num = 2 THEN g.points END), 0) AS DECIMAL(12,2)) AS week_2,
    CAST(coalesce(SUM(CASE WHEN g.week_num = 3 THEN g.points END), 0) AS DECIMAL(12,2)) AS week_3,
    CAST(coalesce(SUM(CASE WHEN g.week_num = 4 THEN g.points END), 0) AS DECIMAL(12,2)) AS week_4,
    CAST(coalesce(SUM(CASE WHEN g.week_num = 5 THEN g.points END), 0) AS DECIMAL(12,2)) AS week_5,
    CAST(coalesce(SUM(CASE WHEN g.week_num = 6 THEN g.points END), 0) AS DECIMAL(12,2)) AS week_6,
    CAST(coalesce(SUM(CASE WHEN g.week_num = 7 THEN g.points END), 0) AS DECIMAL(12,2)) AS week_7,
    CAST(coalesce(SUM(CASE WHEN g.week_num = 8 THEN g.points END), 0) AS DECIMAL(12,2)) AS week_8,
    CAST(coalesce(SUM(CASE WHEN g.week_num = 9 THEN g.points END), 0) AS DECIMAL(12,2)) AS week_9,
    CAST(coalesce(SUM(CASE WHEN g.week_num = 10 THEN g.points END), 0) AS DECIMAL(12,2)) AS week_10,
    CAST(coalesce(SUM(CASE WHEN g.week_num = 11 THEN g.points END), 0) AS DECIMAL(12,2)) AS week_11,
    CAST(coalesce(SUM(CASE WHEN g.week_num = 12 THEN g.points END), 0) AS DECIMAL(12,2)) AS week_12,
    CAST(coalesce(SUM(CASE WHEN g.week_num = 13 THEN g.points END), 0) AS DECIMAL(12,2)) AS week_13,
    CAST(coalesce(SUM(CASE WHEN g.week_num = 14 THEN g.points END), 0) AS DECIMAL(12,2)) AS week_14,
    CAST(coalesce(SUM(CASE WHEN g.week_num = 15 THEN g.points END), 0) AS DECIMAL(12,2)) AS week_15,
    CAST(coalesce(SUM(CASE WHEN g.week_num = 16 THEN g.points END), 0) AS DECIMAL(12,2)) AS week_16
FROM (@dynasty_game_points@) g JOIN players p ON p.pid = g.pid
GROUP BY g.pid, g.season, p.ln, p.fn, p.pos, p.team
