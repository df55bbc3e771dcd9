-- Plain mean of implied probabilities and distinct bookmakers per game.
SELECT game_id, avg(home_implied_prob) AS home_implied_prob,
       avg(away_implied_prob) AS away_implied_prob,
       count(DISTINCT bookmaker) AS num_bookmakers
FROM odds GROUP BY game_id
