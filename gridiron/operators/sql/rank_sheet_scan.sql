-- Ranking-sheet body rows as rank, two name tokens, short position and canonical team.
SELECT sheet, CASE WHEN regexp_full_match(rk, '[0-9]+') THEN TRY_CAST(rk AS INTEGER) END AS rank,
    t[1] AS fn, t[2] AS ln, substr(pos, 1, 2) AS pos, CASE team WHEN 'KC' THEN 'KAN' WHEN 'GB' THEN 'GNB' WHEN 'TB' THEN 'TAM' WHEN 'SF' THEN 'SFO' WHEN 'NO' THEN 'NOR' WHEN 'LV' THEN 'LVR' WHEN 'NE' THEN 'NWE' WHEN 'JAC' THEN 'JAX' ELSE team END AS team,
    player_name AS raw_name, pos AS raw_pos
FROM (SELECT *, string_split(player_name, ' ') AS t FROM rank_sheets WHERE rk IS DISTINCT FROM 'RK')
