-- Each bookmaker quote with the last market price from the same moment or before.
WITH prices AS (
  SELECT game_id, fetched_at, source, home_prob
  FROM (SELECT *, row_number() OVER (PARTITION BY game_id, fetched_at ORDER BY home_prob DESC, source DESC) AS rn
        FROM market_odds
        WHERE source IS NOT NULL AND home_prob IS NOT NULL AND fetched_at IS NOT NULL)
  WHERE rn = 1
)
SELECT o.game_id, o.bookmaker, o.fetched_at, o.home_implied_prob,
       p.source AS market_source, p.home_prob AS market_home_prob, p.fetched_at AS market_fetched_at,
       o.home_implied_prob - p.home_prob AS gap
FROM odds o
ASOF LEFT JOIN prices p ON o.game_id = p.game_id AND o.fetched_at >= p.fetched_at
