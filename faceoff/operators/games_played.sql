-- Home and away counts joined in full, missing sides as 0.
WITH h AS (SELECT season, home_team AS team, count(*) AS n
           FROM games WHERE home_win IS NOT NULL GROUP BY 1, 2),
     a AS (SELECT season, away_team AS team, count(*) AS n
           FROM games WHERE home_win IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(h.season, a.season) AS season, coalesce(h.team, a.team) AS team,
       coalesce(h.n, 0) AS home_games, coalesce(a.n, 0) AS away_games,
       coalesce(h.n, 0) + coalesce(a.n, 0) AS games_played
FROM h FULL OUTER JOIN a ON h.season = a.season AND h.team = a.team
