-- The default team (home team of the smallest game_id) from its own side.
WITH c AS (
  SELECT game_id, season, date, home_team, away_team, home_score, away_score,
         CAST(home_win AS INTEGER) AS home_win, went_to_ot
  FROM games WHERE home_win IS NOT NULL),
log AS (
  SELECT c.*, home_team AS team, 'home' AS perspective, home_score AS goals_for,
         away_score AS goals_against, home_win AS team_win FROM c
  UNION ALL
  SELECT c.*, away_team, 'away', away_score, home_score, 1 - home_win FROM c),
t AS (SELECT home_team AS team FROM games ORDER BY game_id LIMIT 1)
SELECT game_id, season, date, home_team, away_team, home_score, away_score, home_win,
       went_to_ot, perspective, goals_for, goals_against, team_win
FROM log
WHERE team = (SELECT team FROM t)
