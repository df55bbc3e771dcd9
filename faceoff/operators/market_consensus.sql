-- Mean prediction-market probabilities and distinct markets per game.
SELECT game_id, avg(home_prob) AS home_prob, avg(away_prob) AS away_prob,
       count(DISTINCT source) AS num_sources
FROM market_odds GROUP BY game_id
