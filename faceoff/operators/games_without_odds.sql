-- Completed games without any quote.
SELECT game_id, season, date, home_team, away_team
FROM games g
WHERE home_win IS NOT NULL AND NOT EXISTS (SELECT 1 FROM odds o WHERE o.game_id = g.game_id)
