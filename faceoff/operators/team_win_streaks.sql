-- Longest win streak per season and team (gaps and islands).
WITH c AS (
  SELECT game_id, season, date, home_team, away_team, home_score, away_score,
         CAST(home_win AS INTEGER) AS home_win, went_to_ot
  FROM games WHERE home_win IS NOT NULL),
log AS (
  SELECT c.*, home_team AS team, 'home' AS perspective, home_score AS goals_for,
         away_score AS goals_against, home_win AS team_win FROM c
  UNION ALL
  SELECT c.*, away_team, 'away', away_score, home_score, 1 - home_win FROM c),
o AS (
  SELECT season, team, team_win,
         row_number() OVER (PARTITION BY season, team ORDER BY date, game_id, perspective)
       - row_number() OVER (PARTITION BY season, team, team_win ORDER BY date, game_id, perspective) AS grp
  FROM log),
runs AS (SELECT season, team, grp, count(*) AS len FROM o WHERE team_win = 1 GROUP BY 1, 2, 3),
tot AS (SELECT season, team, count(*) AS games, count(*) FILTER (WHERE team_win = 1) AS wins
        FROM log GROUP BY 1, 2)
SELECT t.season, t.team, t.games, t.wins, coalesce(max(r.len), 0) AS longest_win_streak
FROM tot t LEFT JOIN runs r ON r.season = t.season AND r.team = t.team
GROUP BY 1, 2, 3, 4
