-- Ranking-sheet names: first token, second token, and all tokens after the first.
SELECT sheet, rk, player_name, t[1] AS fn, t[2] AS ln_sheet,
    CASE WHEN len(t) > 1 THEN array_to_string(t[2:], ' ') END AS ln_roster
FROM (SELECT *, string_split(player_name, ' ') AS t FROM rank_sheets WHERE rk IS DISTINCT FROM 'RK')
