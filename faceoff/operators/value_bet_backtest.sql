-- Returns of one unit on every side that markets rate above a bookmaker's price.
WITH g AS (SELECT game_id, season, date, home_win FROM games WHERE home_win IS NOT NULL),
     b AS (SELECT o.* FROM odds o JOIN g USING (game_id)
           WHERE bookmaker IS NOT NULL AND fetched_at < CAST(g.date AS TIMESTAMP)
           QUALIFY row_number() OVER (PARTITION BY game_id, bookmaker ORDER BY fetched_at DESC,
               home_ml DESC NULLS LAST, away_ml DESC NULLS LAST,
               home_implied_prob DESC NULLS LAST, away_implied_prob DESC NULLS LAST) = 1),
     m AS (SELECT o.* FROM market_odds o JOIN g USING (game_id)
           WHERE source IS NOT NULL AND fetched_at < CAST(g.date AS TIMESTAMP)
           QUALIFY row_number() OVER (PARTITION BY game_id, source ORDER BY fetched_at DESC,
               home_prob DESC NULLS LAST, away_prob DESC NULLS LAST) = 1),
     p AS (SELECT game_id, avg(home_prob / (home_prob + away_prob)) AS p FROM m
           WHERE home_prob + away_prob > 0 GROUP BY 1),
     s AS (SELECT season, bookmaker, p AS chance, home_ml AS ml, home_win AS won FROM b JOIN p USING (game_id) JOIN g USING (game_id)
           UNION ALL
           SELECT season, bookmaker, 1 - p, away_ml, NOT home_win FROM b JOIN p USING (game_id) JOIN g USING (game_id)),
     r AS (SELECT *, 1 + CASE WHEN ml >= 100 THEN ml / 100.0 WHEN ml <= -100 THEN -100.0 / ml END AS back FROM s)
SELECT season, bookmaker, count(*) AS bets, count(*) FILTER (won) AS wins,
       CAST(sum(CASE WHEN won THEN CAST(back AS DOUBLE) ELSE 0 END) AS DOUBLE) AS returned,
       sum(CASE WHEN won THEN CAST(back AS DOUBLE) ELSE 0 END) / count(*) AS return_rate
FROM r WHERE chance * back > 1 + 1e-9
GROUP BY 1, 2
