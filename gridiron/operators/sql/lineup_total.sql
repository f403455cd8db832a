-- Picks and FanDuel points per lineup; every matching box-score line counts.
WITH f AS (@fanduel_player_points@),
picks AS (
    SELECT l.lineup_id, l.pid, l.season, l.game_num, ROW_NUMBER() OVER () AS pick_id FROM lineups l
)
SELECT p.lineup_id, COUNT(DISTINCT p.pick_id) AS picks, CAST(coalesce(SUM(f.points), 0) AS DECIMAL(12,2)) AS points
FROM picks p LEFT JOIN f ON f.pid = p.pid AND f.season = p.season AND f.game_num = p.game_num
GROUP BY p.lineup_id
