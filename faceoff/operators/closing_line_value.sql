-- Per bookmaker, opening home probability against the game's closing consensus.
WITH q AS (SELECT odds.* FROM odds JOIN games ON odds.game_id = games.game_id AND games.home_win IS NOT NULL
           WHERE bookmaker IS NOT NULL AND fetched_at < CAST(games.date AS TIMESTAMP)),
     k AS (SELECT game_id, bookmaker, min(fetched_at) AS f FROM q GROUP BY 1, 2),
     o AS (SELECT k.game_id, k.bookmaker, avg(q.home_implied_prob) AS p
           FROM k JOIN q ON q.game_id = k.game_id AND q.bookmaker = k.bookmaker AND q.fetched_at = k.f
           GROUP BY 1, 2),
     g AS (SELECT game_id, date FROM games WHERE home_win IS NOT NULL),
     cq AS (SELECT o2.* FROM odds o2 JOIN g ON o2.game_id = g.game_id
            WHERE o2.fetched_at IS NOT NULL AND o2.bookmaker IS NOT NULL
              AND o2.fetched_at < CAST(g.date AS TIMESTAMP)),
     cl AS (SELECT game_id, bookmaker, max(fetched_at) AS t FROM cq GROUP BY 1, 2),
     cb AS (SELECT cq.game_id, cq.bookmaker, avg(cq.home_implied_prob) AS h
            FROM cq JOIN cl ON cq.game_id = cl.game_id AND cq.bookmaker = cl.bookmaker AND cq.fetched_at = cl.t
            GROUP BY 1, 2),
     c AS (SELECT game_id, avg(h) AS p FROM cb GROUP BY 1)
SELECT o.bookmaker, count(*) AS games, avg(o.p - c.p) AS mean_gap, avg(abs(o.p - c.p)) AS mean_abs_gap
FROM o JOIN c ON o.game_id = c.game_id
WHERE o.p IS NOT NULL AND c.p IS NOT NULL
GROUP BY 1
