-- Stats rows with the high-danger share.
SELECT team, season, is_home, goals_for, goals_against, shots_for, shots_against,
       cf_pct, xgf_pct, hdcf, hdca,
       CAST(hdcf AS DOUBLE) / NULLIF(hdcf + hdca, 0) AS hdcf_pct
FROM team_game_stats
