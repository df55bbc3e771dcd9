-- Home results of completed games by back-to-back status of each side.
WITH c AS (SELECT * FROM games WHERE home_win IS NOT NULL),
log AS (SELECT home_team AS team, date FROM c UNION ALL SELECT away_team, date FROM c),
d AS (SELECT DISTINCT team, date FROM log),
p AS (SELECT team, date, date - lag(date) OVER (PARTITION BY team ORDER BY date) AS rest FROM d)
SELECT coalesce(ph.rest = 1, false) AS home_back_to_back,
       coalesce(pa.rest = 1, false) AS away_back_to_back,
       count(*) AS games, count(*) FILTER (WHERE c.home_win) AS home_wins,
       count(*) FILTER (WHERE c.home_win) / count(*) AS home_win_rate,
       avg(c.home_score - c.away_score) AS avg_goal_diff
FROM c
JOIN p ph ON ph.team = c.home_team AND ph.date = c.date
JOIN p pa ON pa.team = c.away_team AND pa.date = c.date
GROUP BY 1, 2
