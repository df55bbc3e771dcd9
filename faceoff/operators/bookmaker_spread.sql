-- Spread of the bookmakers' latest home probabilities per game.
WITH l AS (SELECT game_id, bookmaker, home_ml, away_ml, home_implied_prob, away_implied_prob, fetched_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY game_id, bookmaker
        ORDER BY fetched_at DESC, home_ml DESC NULLS LAST, away_ml DESC NULLS LAST,
                 home_implied_prob DESC NULLS LAST, away_implied_prob DESC NULLS LAST) AS rn
      FROM odds
      WHERE game_id IS NOT NULL AND bookmaker IS NOT NULL AND fetched_at IS NOT NULL)
WHERE rn = 1)
SELECT game_id, count(*) AS books, min(home_implied_prob) AS min_home_prob,
       max(home_implied_prob) AS max_home_prob,
       max(home_implied_prob) - min(home_implied_prob) AS spread
FROM l WHERE home_implied_prob IS NOT NULL GROUP BY game_id
