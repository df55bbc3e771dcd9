-- Home and away rolling form (window 10) per completed game, by brute force.
WITH c AS (
  SELECT game_id, season, date, home_team, away_team, home_score, away_score,
         CAST(home_win AS INTEGER) AS home_win, went_to_ot
  FROM games WHERE home_win IS NOT NULL),
log AS (
  SELECT c.*, home_team AS team, 'home' AS perspective, home_score AS goals_for,
         away_score AS goals_against, home_win AS team_win FROM c
  UNION ALL
  SELECT c.*, away_team, 'away', away_score, home_score, 1 - home_win FROM c),
hist AS (
  SELECT l.game_id, l.team, l.perspective, p.team_win, p.goals_for, p.goals_against,
         row_number() OVER (PARTITION BY l.game_id, l.team, l.perspective
                            ORDER BY p.date DESC, p.game_id DESC, p.perspective DESC) AS rn
  FROM log l JOIN log p ON p.team = l.team AND p.date < l.date),
form AS (
  SELECT l.game_id, l.team, l.perspective,
         avg(h.team_win) AS rolling_win_pct,
         avg(h.goals_for) AS rolling_gf_per_game,
         avg(h.goals_against) AS rolling_ga_per_game,
         count(h.rn) AS rolling_games_available
  FROM log l
  LEFT JOIN hist h ON h.game_id = l.game_id AND h.team = l.team
                  AND h.perspective = l.perspective AND h.rn <= 10
  GROUP BY 1, 2, 3)
SELECT c.game_id, c.season, c.date, c.home_team, c.away_team, c.home_win,
       h.rolling_win_pct AS home_rolling_win_pct, h.rolling_gf_per_game AS home_rolling_gf_per_game,
       h.rolling_ga_per_game AS home_rolling_ga_per_game,
       h.rolling_games_available AS home_rolling_games_available,
       a.rolling_win_pct AS away_rolling_win_pct, a.rolling_gf_per_game AS away_rolling_gf_per_game,
       a.rolling_ga_per_game AS away_rolling_ga_per_game,
       a.rolling_games_available AS away_rolling_games_available,
       h.rolling_win_pct - a.rolling_win_pct AS win_pct_diff,
       h.rolling_gf_per_game - a.rolling_gf_per_game AS gf_per_game_diff,
       h.rolling_ga_per_game - a.rolling_ga_per_game AS ga_per_game_diff
FROM c
JOIN form h ON h.game_id = c.game_id AND h.perspective = 'home' AND h.team = c.home_team
JOIN form a ON a.game_id = c.game_id AND a.perspective = 'away' AND a.team = c.away_team
