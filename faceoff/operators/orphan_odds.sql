-- Quotes whose game_id matches no stored game.
SELECT game_id, count(*) AS quotes, count(DISTINCT bookmaker) AS bookmakers,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM odds
WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM games)
GROUP BY game_id
