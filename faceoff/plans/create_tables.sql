-- Row counts after creating the absent odds tables empty.
SELECT 'games' AS table_name, count(*) AS rows FROM games
UNION ALL SELECT 'team_game_stats', count(*) FROM team_game_stats
UNION ALL SELECT 'odds', 0
UNION ALL SELECT 'market_odds', 0
