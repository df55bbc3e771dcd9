-- Brier score and log loss of each bookmaker's closing, margin-free home probability per season.
WITH g AS (SELECT game_id, season, date, CAST(home_win AS INTEGER) AS y
           FROM games WHERE home_win IS NOT NULL),
     q AS (SELECT o.* FROM odds o JOIN g ON o.game_id = g.game_id
           WHERE o.fetched_at IS NOT NULL AND o.bookmaker IS NOT NULL
             AND o.fetched_at < CAST(g.date AS TIMESTAMP)),
     l AS (SELECT game_id, bookmaker, max(fetched_at) AS t FROM q GROUP BY 1, 2),
     b AS (SELECT q.game_id, q.bookmaker, avg(q.home_implied_prob) AS h, avg(q.away_implied_prob) AS a
           FROM q JOIN l ON q.game_id = l.game_id AND q.bookmaker = l.bookmaker AND q.fetched_at = l.t
           GROUP BY 1, 2),
     s AS (SELECT b.bookmaker, g.season, g.y, b.h / (b.h + b.a) AS p
           FROM b JOIN g ON b.game_id = g.game_id
           WHERE b.h IS NOT NULL AND b.a IS NOT NULL AND b.h + b.a > 0),
     k AS (SELECT *, least(greatest(p, 1e-15), 1 - 1e-15) AS pc FROM s)
SELECT bookmaker, season, count(*) AS games, avg((p - y) * (p - y)) AS brier,
       avg(-(y * ln(pc) + (1 - y) * ln(1 - pc))) AS log_loss
FROM k GROUP BY 1, 2
