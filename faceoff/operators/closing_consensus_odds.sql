-- Consensus of each bookmaker's last quote before the game date began.
WITH g AS (SELECT game_id, season, date, CAST(home_win AS INTEGER) AS home_win
           FROM games WHERE home_win IS NOT NULL),
     q AS (SELECT o.* FROM odds o JOIN g ON o.game_id = g.game_id
           WHERE o.fetched_at IS NOT NULL AND o.bookmaker IS NOT NULL
             AND o.fetched_at < CAST(g.date AS TIMESTAMP)),
     l AS (SELECT game_id, bookmaker, max(fetched_at) AS t FROM q GROUP BY 1, 2),
     b AS (SELECT q.game_id, q.bookmaker, avg(q.home_implied_prob) AS h, avg(q.away_implied_prob) AS a
           FROM q JOIN l ON q.game_id = l.game_id AND q.bookmaker = l.bookmaker AND q.fetched_at = l.t
           GROUP BY 1, 2)
SELECT b.game_id, g.season, g.home_win, avg(b.h) AS closing_home_prob,
       avg(b.a) AS closing_away_prob, count(*) AS num_bookmakers
FROM b JOIN g ON b.game_id = g.game_id
GROUP BY 1, 2, 3
