-- Team codes in completed games without stats, and stats without completed games.
WITH p AS (
  SELECT season, team, count(*) AS games FROM (
    SELECT season, home_team AS team FROM games WHERE home_win IS NOT NULL
    UNION ALL
    SELECT season, away_team FROM games WHERE home_win IS NOT NULL) GROUP BY 1, 2),
s AS (SELECT DISTINCT season, team FROM team_game_stats)
SELECT p.season, p.team, 'games_only' AS side, p.games FROM p
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.season = p.season AND s.team = p.team)
UNION ALL
SELECT s.season, s.team, 'stats_only', 0 FROM s
WHERE NOT EXISTS (SELECT 1 FROM p WHERE s.season = p.season AND s.team = p.team)
