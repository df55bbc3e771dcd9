-- Runs of a game's quotes at most ten minutes apart, with three bookmakers or more.
WITH quotes AS (
  SELECT DISTINCT * FROM odds
  WHERE game_id IS NOT NULL AND bookmaker IS NOT NULL AND fetched_at IS NOT NULL AND home_implied_prob IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN fetched_at - lag(fetched_at) OVER w <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS opens
  FROM quotes WINDOW w AS (PARTITION BY game_id ORDER BY fetched_at)
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY game_id ORDER BY fetched_at RANGE UNBOUNDED PRECEDING) AS burst FROM marked
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY game_id, burst, bookmaker
      ORDER BY fetched_at DESC, home_ml DESC NULLS LAST, away_ml DESC NULLS LAST,
               home_implied_prob DESC, away_implied_prob DESC NULLS LAST) AS rn
  FROM numbered
), lasts AS (
  SELECT game_id, burst, bookmaker, home_implied_prob AS p,
         lag(home_implied_prob) OVER (PARTITION BY game_id, bookmaker ORDER BY burst) AS before
  FROM ranked WHERE rn = 1
), moves AS (
  SELECT game_id, burst, count(*) AS bookmakers, count(before) AS repriced, avg(p - before) AS mean_move
  FROM lasts GROUP BY ALL
), spans AS (
  SELECT game_id, burst, min(fetched_at) AS burst_start, max(fetched_at) AS burst_end, count(*) AS quotes
  FROM numbered GROUP BY ALL
)
SELECT game_id, burst_start, burst_end, quotes, bookmakers, repriced, mean_move
FROM spans JOIN moves USING (game_id, burst)
WHERE bookmakers >= 3
