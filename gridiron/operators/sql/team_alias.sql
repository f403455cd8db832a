-- Each team value of the game logs and its canonical code.
SELECT DISTINCT team, CASE team WHEN 'KC' THEN 'KAN' WHEN 'GB' THEN 'GNB' WHEN 'TB' THEN 'TAM' WHEN 'SF' THEN 'SFO' WHEN 'NO' THEN 'NOR' WHEN 'LV' THEN 'LVR' WHEN 'NE' THEN 'NWE' WHEN 'JAC' THEN 'JAX' ELSE team END AS code
FROM game_logs
