-- Violations of the market_odds key and required columns against an empty target.
WITH k AS (SELECT game_id, source FROM market_odds WHERE game_id IS NOT NULL AND source IS NOT NULL
           GROUP BY 1, 2 HAVING count(*) > 1)
SELECT game_id, source, fetched_at, 'null_required' AS reason FROM market_odds
WHERE game_id IS NULL OR source IS NULL OR fetched_at IS NULL
UNION ALL
SELECT o.game_id, o.source, o.fetched_at, 'duplicate_key'
FROM market_odds o JOIN k ON o.game_id = k.game_id AND o.source = k.source
