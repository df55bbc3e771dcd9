-- Per bookmaker, quotes taken at or after the game's earliest scheduled start.
WITH e AS (SELECT games[i].id AS id, games[i].startTimeUTC AS st
           FROM (SELECT games, generate_subscripts(games, 1) AS i FROM schedules WHERE games IS NOT NULL)),
s AS (SELECT CAST(id AS VARCHAR) AS game_id, min(try_strptime(st, '%Y-%m-%dT%H:%M:%SZ')) AS start_at
      FROM e WHERE id IS NOT NULL GROUP BY 1)
SELECT o.bookmaker, count(*) AS quotes,
       count(*) FILTER (WHERE o.fetched_at >= s.start_at) AS late_quotes,
       count(*) FILTER (WHERE o.fetched_at >= s.start_at) / count(*) AS late_share
FROM odds o JOIN s ON o.game_id = s.game_id
WHERE o.fetched_at IS NOT NULL AND s.start_at IS NOT NULL
GROUP BY 1
