-- Six counts describing the loaded tables.
SELECT 'games' AS table_name, 'completed_rows' AS measure, count(*) AS value
FROM games WHERE home_win IS NOT NULL
UNION ALL
SELECT 'games', 'completed_seasons', count(DISTINCT season) FROM games WHERE home_win IS NOT NULL
UNION ALL
SELECT 'team_game_stats', 'rows', count(*) FROM team_game_stats
UNION ALL
SELECT 'team_game_stats', 'seasons', count(DISTINCT season) FROM team_game_stats
UNION ALL
SELECT 'team_game_stats', 'teams', count(DISTINCT team) FROM team_game_stats
UNION ALL
SELECT 'odds', 'games', count(DISTINCT game_id) FROM odds
