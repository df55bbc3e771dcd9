-- Per season, bookmaker and market consensus accuracy on completed games quoted by both.
WITH b AS (SELECT game_id, avg(home_implied_prob) AS bh, avg(away_implied_prob) AS ba
           FROM odds GROUP BY game_id),
     m AS (SELECT game_id, avg(home_prob) AS mh, avg(away_prob) AS ma
           FROM market_odds GROUP BY game_id),
     j AS (SELECT g.season, CAST(g.home_win AS INTEGER) AS y,
                  b.bh / (b.bh + b.ba) AS pb, m.mh / (m.mh + m.ma) AS pm
           FROM games g JOIN b ON b.game_id = g.game_id JOIN m ON m.game_id = g.game_id
           WHERE g.home_win IS NOT NULL
             AND b.bh IS NOT NULL AND b.ba IS NOT NULL AND b.bh + b.ba > 0
             AND m.mh IS NOT NULL AND m.ma IS NOT NULL AND m.mh + m.ma > 0),
     k AS (SELECT *, least(greatest(pb, 1e-15), 1 - 1e-15) AS cb,
                     least(greatest(pm, 1e-15), 1 - 1e-15) AS cm FROM j)
SELECT season, count(*) AS games,
       avg((pb - y) * (pb - y)) AS book_brier,
       avg(-(y * ln(cb) + (1 - y) * ln(1 - cb))) AS book_log_loss,
       avg((pm - y) * (pm - y)) AS market_brier,
       avg(-(y * ln(cm) + (1 - y) * ln(1 - cm))) AS market_log_loss
FROM k GROUP BY season
