-- The latest prediction-market quote per game and source.
SELECT game_id, source, home_prob, away_prob, fetched_at
FROM market_odds
WHERE game_id IS NOT NULL AND source IS NOT NULL AND fetched_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY game_id, source
    ORDER BY fetched_at DESC, home_prob DESC NULLS LAST, away_prob DESC NULLS LAST) = 1
