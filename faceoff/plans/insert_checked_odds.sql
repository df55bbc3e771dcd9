-- Violations of the odds key and required columns against an empty target.
WITH k AS (SELECT game_id, bookmaker FROM odds WHERE game_id IS NOT NULL AND bookmaker IS NOT NULL
           GROUP BY 1, 2 HAVING count(*) > 1)
SELECT game_id, bookmaker, fetched_at, 'null_required' AS reason FROM odds
WHERE game_id IS NULL OR bookmaker IS NULL OR fetched_at IS NULL
UNION ALL
SELECT o.game_id, o.bookmaker, o.fetched_at, 'duplicate_key'
FROM odds o JOIN k ON o.game_id = k.game_id AND o.bookmaker = k.bookmaker
