-- Completed games per season, team and side.
SELECT season, home_team AS team, 'home' AS side, count(*) AS games
FROM games WHERE home_win IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT season, away_team, 'away', count(*)
FROM games WHERE home_win IS NOT NULL GROUP BY 1, 2
