-- Days since each team's previous game date.
WITH c AS (
  SELECT game_id, season, date, home_team, away_team, home_score, away_score,
         CAST(home_win AS INTEGER) AS home_win, went_to_ot
  FROM games WHERE home_win IS NOT NULL),
log AS (
  SELECT c.*, home_team AS team, 'home' AS perspective, home_score AS goals_for,
         away_score AS goals_against, home_win AS team_win FROM c
  UNION ALL
  SELECT c.*, away_team, 'away', away_score, home_score, 1 - home_win FROM c),
d AS (SELECT DISTINCT team, date FROM log),
p AS (SELECT team, date, lag(date) OVER (PARTITION BY team ORDER BY date) AS prev_date FROM d)
SELECT l.game_id, l.team, l.perspective, l.date,
       CAST(l.date - p.prev_date AS INTEGER) AS rest_days,
       coalesce(l.date - p.prev_date = 1, false) AS back_to_back
FROM log l JOIN p ON p.team = l.team AND p.date = l.date
