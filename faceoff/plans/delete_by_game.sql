-- Rows removed and left per table when deleting the games of season 20212022.
WITH ids AS (SELECT game_id FROM games WHERE season = '20212022')
SELECT 'games' AS table_name,
       count(*) FILTER (WHERE game_id IN (SELECT game_id FROM ids)) AS rows_deleted,
       count(*) FILTER (WHERE game_id IS NULL OR game_id NOT IN (SELECT game_id FROM ids)) AS rows_left
FROM games
UNION ALL
SELECT 'team_game_stats',
       count(*) FILTER (WHERE game_id IN (SELECT game_id FROM ids)),
       count(*) FILTER (WHERE game_id IS NULL OR game_id NOT IN (SELECT game_id FROM ids))
FROM team_game_stats
UNION ALL
SELECT 'odds',
       count(*) FILTER (WHERE game_id IN (SELECT game_id FROM ids)),
       count(*) FILTER (WHERE game_id IS NULL OR game_id NOT IN (SELECT game_id FROM ids))
FROM odds
UNION ALL
SELECT 'market_odds',
       count(*) FILTER (WHERE game_id IN (SELECT game_id FROM ids)),
       count(*) FILTER (WHERE game_id IS NULL OR game_id NOT IN (SELECT game_id FROM ids))
FROM market_odds
