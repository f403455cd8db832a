-- Stored game logs with lone double quotes read as 0.
SELECT
    CASE WHEN pid = '"' THEN '0' ELSE pid END AS pid,
    CASE WHEN fn = '"' THEN '0' ELSE fn END AS fn,
    CASE WHEN ln = '"' THEN '0' ELSE ln END AS ln,
    CASE WHEN season = '"' THEN '0' ELSE season END AS season,
    CASE WHEN ranker = '"' THEN '0' ELSE ranker END AS ranker,
    CASE WHEN game_date = '"' THEN '0' ELSE game_date END AS game_date,
    CASE WHEN game_num = '"' THEN '0' ELSE game_num END AS game_num,
    CASE WHEN week_num = '"' THEN '0' ELSE week_num END AS week_num,
    CASE WHEN age = '"' THEN '0' ELSE age END AS age,
    CASE WHEN team = '"' THEN '0' ELSE team END AS team,
    CASE WHEN game_location = '"' THEN '0' ELSE game_location END AS game_location,
    CASE WHEN opp = '"' THEN '0' ELSE opp END AS opp,
    CASE WHEN game_result = '"' THEN '0' ELSE game_result END AS game_result,
    CASE WHEN gs = '"' THEN '0' ELSE gs END AS gs,
    CASE WHEN targets = '"' THEN '0' ELSE targets END AS targets,
    CASE WHEN rec = '"' THEN '0' ELSE rec END AS rec,
    CASE WHEN rec_yds = '"' THEN '0' ELSE rec_yds END AS rec_yds,
    CASE WHEN rec_yds_per_rec = '"' THEN '0' ELSE rec_yds_per_rec END AS rec_yds_per_rec,
    CASE WHEN rec_td = '"' THEN '0' ELSE rec_td END AS rec_td,
    CASE WHEN catch_pct = '"' THEN '0' ELSE catch_pct END AS catch_pct,
    CASE WHEN rec_yds_per_tgt = '"' THEN '0' ELSE rec_yds_per_tgt END AS rec_yds_per_tgt,
    CASE WHEN rush_att = '"' THEN '0' ELSE rush_att END AS rush_att,
    CASE WHEN rush_yds = '"' THEN '0' ELSE rush_yds END AS rush_yds,
    CASE WHEN rush_yds_per_att = '"' THEN '0' ELSE rush_yds_per_att END AS rush_yds_per_att,
    CASE WHEN rush_td = '"' THEN '0' ELSE rush_td END AS rush_td,
    CASE WHEN pass_cmp = '"' THEN '0' ELSE pass_cmp END AS pass_cmp,
    CASE WHEN pass_att = '"' THEN '0' ELSE pass_att END AS pass_att,
    CASE WHEN pass_cmp_perc = '"' THEN '0' ELSE pass_cmp_perc END AS pass_cmp_perc,
    CASE WHEN pass_yds = '"' THEN '0' ELSE pass_yds END AS pass_yds,
    CASE WHEN pass_td = '"' THEN '0' ELSE pass_td END AS pass_td,
    CASE WHEN pass_int = '"' THEN '0' ELSE pass_int END AS pass_int,
    CASE WHEN pass_rating = '"' THEN '0' ELSE pass_rating END AS pass_rating,
    CASE WHEN pass_sacked = '"' THEN '0' ELSE pass_sacked END AS pass_sacked,
    CASE WHEN pass_sacked_yds = '"' THEN '0' ELSE pass_sacked_yds END AS pass_sacked_yds,
    CASE WHEN pass_yds_per_att = '"' THEN '0' ELSE pass_yds_per_att END AS pass_yds_per_att,
    CASE WHEN pass_adj_yds_per_att = '"' THEN '0' ELSE pass_adj_yds_per_att END AS pass_adj_yds_per_att,
    CASE WHEN kick_ret = '"' THEN '0' ELSE kick_ret END AS kick_ret,
    CASE WHEN kick_ret_yds = '"' THEN '0' ELSE kick_ret_yds END AS kick_ret_yds,
    CASE WHEN kick_ret_yds_per_ret = '"' THEN '0' ELSE kick_ret_yds_per_ret END AS kick_ret_yds_per_ret,
    CASE WHEN kick_ret_td = '"' THEN '0' ELSE kick_ret_td END AS kick_ret_td,
    CASE WHEN punt_ret = '"' THEN '0' ELSE punt_ret END AS punt_ret,
    CASE WHEN punt_ret_yds = '"' THEN '0' ELSE punt_ret_yds END AS punt_ret_yds,
    CASE WHEN punt_ret_yds_per_ret = '"' THEN '0' ELSE punt_ret_yds_per_ret END AS punt_ret_yds_per_ret,
    CASE WHEN punt_ret_td = '"' THEN '0' ELSE punt_ret_td END AS punt_ret_td,
    CASE WHEN two_pt_md = '"' THEN '0' ELSE two_pt_md END AS two_pt_md,
    CASE WHEN all_td = '"' THEN '0' ELSE all_td END AS all_td,
    CASE WHEN scoring = '"' THEN '0' ELSE scoring END AS scoring,
    CASE WHEN fumbles = '"' THEN '0' ELSE fumbles END AS fumbles,
    CASE WHEN fumbles_lost = '"' THEN '0' ELSE fumbles_lost END AS fumbles_lost,
    CASE WHEN fumbles_rec = '"' THEN '0' ELSE fumbles_rec END AS fumbles_rec,
    CASE WHEN fumbles_rec_yds = '"' THEN '0' ELSE fumbles_rec_yds END AS fumbles_rec_yds,
    CASE WHEN fumbles_rec_td = '"' THEN '0' ELSE fumbles_rec_td END AS fumbles_rec_td,
    CASE WHEN offense = '"' THEN '0' ELSE offense END AS offense,
    CASE WHEN off_pct = '"' THEN '0' ELSE off_pct END AS off_pct,
    CASE WHEN defense = '"' THEN '0' ELSE defense END AS defense,
    CASE WHEN def_pct = '"' THEN '0' ELSE def_pct END AS def_pct,
    CASE WHEN special_teams = '"' THEN '0' ELSE special_teams END AS special_teams,
    CASE WHEN st_pct = '"' THEN '0' ELSE st_pct END AS st_pct,
    CASE WHEN status = '"' THEN '0' ELSE status END AS status,
    CASE WHEN reason = '"' THEN '0' ELSE reason END AS reason
FROM game_logs
