-- Quoted home probability of completed games by whole hours before the scheduled start.
WITH e AS (SELECT games[i].id AS id, games[i].startTimeUTC AS st
           FROM (SELECT games, generate_subscripts(games, 1) AS i FROM schedules WHERE games IS NOT NULL)),
s AS (SELECT CAST(id AS VARCHAR) AS game_id, min(try_strptime(st, '%Y-%m-%dT%H:%M:%SZ')) AS start_at
      FROM e WHERE id IS NOT NULL GROUP BY 1),
q AS (SELECT g.season, o.game_id, o.home_implied_prob,
             CAST(floor((epoch_us(s.start_at) - epoch_us(o.fetched_at)) / 3600000000) AS INTEGER) AS hours_to_start
      FROM odds o
      JOIN s ON o.game_id = s.game_id
      JOIN games g ON g.game_id = o.game_id
      WHERE g.home_win IS NOT NULL AND s.start_at IS NOT NULL AND o.fetched_at IS NOT NULL
        AND o.home_implied_prob IS NOT NULL AND o.fetched_at < s.start_at)
SELECT season, hours_to_start, count(*) AS quotes, count(DISTINCT game_id) AS games,
       avg(home_implied_prob) AS mean_home_prob
FROM q GROUP BY 1, 2
