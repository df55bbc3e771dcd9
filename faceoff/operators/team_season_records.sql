-- Per season and team record from the game log.
WITH c AS (
  SELECT game_id, season, date, home_team, away_team, home_score, away_score,
         CAST(home_win AS INTEGER) AS home_win, went_to_ot
  FROM games WHERE home_win IS NOT NULL),
log AS (
  SELECT c.*, home_team AS team, 'home' AS perspective, home_score AS goals_for,
         away_score AS goals_against, home_win AS team_win FROM c
  UNION ALL
  SELECT c.*, away_team, 'away', away_score, home_score, 1 - home_win FROM c)
SELECT season, team, count(*) AS games,
       count(*) FILTER (WHERE team_win = 1) AS wins,
       count(*) - count(*) FILTER (WHERE team_win = 1) AS losses,
       count(*) FILTER (WHERE coalesce(went_to_ot, false)) AS ot_games,
       CAST(coalesce(sum(goals_for), 0) AS BIGINT) AS goals_for,
       CAST(coalesce(sum(goals_against), 0) AS BIGINT) AS goals_against,
       CAST(coalesce(sum(goals_for), 0) - coalesce(sum(goals_against), 0) AS BIGINT) AS goal_diff
FROM log GROUP BY 1, 2
