-- Realised home-win rate against the margin-free consensus, per 0.05 probability band.
WITH c AS (SELECT game_id, avg(home_implied_prob) AS h, avg(away_implied_prob) AS a
           FROM odds GROUP BY game_id),
     j AS (SELECT CAST(g.home_win AS INTEGER) AS y, c.h / (c.h + c.a) AS p
           FROM games g JOIN c ON c.game_id = g.game_id
           WHERE g.home_win IS NOT NULL AND c.h IS NOT NULL AND c.a IS NOT NULL AND c.h + c.a > 0)
SELECT floor(p * 20 + 1e-9) / 20 AS band_low, count(*) AS games, avg(p) AS mean_prob,
       avg(y) AS home_win_rate
FROM j GROUP BY 1
