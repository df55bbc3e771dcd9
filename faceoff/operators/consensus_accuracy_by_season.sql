-- Brier score and log loss of the normalised consensus per season.
WITH c AS (SELECT game_id, avg(home_implied_prob) AS h, avg(away_implied_prob) AS a
           FROM odds GROUP BY game_id),
     j AS (SELECT g.season, CAST(g.home_win AS INTEGER) AS y, c.h / (c.h + c.a) AS p
           FROM games g JOIN c ON c.game_id = g.game_id
           WHERE g.home_win IS NOT NULL AND c.h IS NOT NULL AND c.a IS NOT NULL AND c.h + c.a > 0),
     k AS (SELECT *, least(greatest(p, 1e-15), 1 - 1e-15) AS pc FROM j)
SELECT season, count(*) AS games, avg((p - y) * (p - y)) AS brier,
       avg(-(y * ln(pc) + (1 - y) * ln(1 - pc))) AS log_loss, avg(y) AS home_win_rate
FROM k GROUP BY season
