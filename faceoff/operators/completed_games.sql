-- Stored games that have a result, home_win as 1 / 0.
SELECT game_id, season, date, home_team, away_team, home_score, away_score,
       CAST(home_win AS INTEGER) AS home_win, went_to_ot
FROM games
WHERE home_win IS NOT NULL
