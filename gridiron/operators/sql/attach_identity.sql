-- Box-score lines with the player's names in front.
SELECT b.pid, p.fn, p.ln, b.season, b.game_num, b.pass_cmp, b.pass_yds, b.pass_td, b.pass_int,
    b.rush_att, b.rush_yds, b.rush_td, b.rec, b.rec_yds, b.rec_td, b.fumbles_lost
FROM box_scores b LEFT JOIN players p ON p.pid = b.pid
