-- Bookmaker against market consensus home probability.
WITH b AS (SELECT game_id, avg(home_implied_prob) AS p, count(DISTINCT bookmaker) AS nb
           FROM odds GROUP BY game_id),
     m AS (SELECT game_id, avg(home_prob) AS p, count(DISTINCT source) AS ns
           FROM market_odds GROUP BY game_id)
SELECT b.game_id, b.p AS book_home_prob, m.p AS market_home_prob, b.p - m.p AS gap,
       b.nb AS num_bookmakers, m.ns AS num_sources
FROM b JOIN m ON b.game_id = m.game_id
