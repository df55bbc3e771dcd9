-- Completed games of season 20242025.
SELECT game_id, season, date, home_team, away_team, home_score, away_score,
       CAST(home_win AS INTEGER) AS home_win, went_to_ot
FROM games
WHERE season = '20242025' AND home_win IS NOT NULL
