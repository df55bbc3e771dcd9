-- Opening and closing mean home probability per game and bookmaker.
WITH q AS (SELECT * FROM odds
           WHERE game_id IS NOT NULL AND bookmaker IS NOT NULL AND fetched_at IS NOT NULL),
     k AS (SELECT game_id, bookmaker, count(*) AS quotes, min(fetched_at) AS f, max(fetched_at) AS l
           FROM q GROUP BY 1, 2),
     o AS (SELECT k.game_id, k.bookmaker, avg(q.home_implied_prob) AS p
           FROM k JOIN q ON q.game_id = k.game_id AND q.bookmaker = k.bookmaker AND q.fetched_at = k.f
           GROUP BY 1, 2),
     c AS (SELECT k.game_id, k.bookmaker, avg(q.home_implied_prob) AS p
           FROM k JOIN q ON q.game_id = k.game_id AND q.bookmaker = k.bookmaker AND q.fetched_at = k.l
           GROUP BY 1, 2)
SELECT k.game_id, k.bookmaker, k.quotes, k.f AS first_fetched_at, k.l AS last_fetched_at,
       o.p AS opening_home_prob, c.p AS closing_home_prob, c.p - o.p AS move
FROM k
JOIN o ON o.game_id = k.game_id AND o.bookmaker = k.bookmaker
JOIN c ON c.game_id = k.game_id AND c.bookmaker = k.bookmaker
