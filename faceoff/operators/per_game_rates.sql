-- Season goals per loaded completed game.
WITH h AS (SELECT season, home_team AS team, count(*) AS n
           FROM games WHERE home_win IS NOT NULL GROUP BY 1, 2),
     a AS (SELECT season, away_team AS team, count(*) AS n
           FROM games WHERE home_win IS NOT NULL GROUP BY 1, 2),
     gp AS (SELECT coalesce(h.season, a.season) AS season, coalesce(h.team, a.team) AS team,
                   coalesce(h.n, 0) + coalesce(a.n, 0) AS games_played
            FROM h FULL OUTER JOIN a ON h.season = a.season AND h.team = a.team)
SELECT s.game_id, s.team, s.season, gp.games_played,
       CAST(s.goals_for AS DOUBLE) / NULLIF(gp.games_played, 0) AS gf_per_game,
       CAST(s.goals_against AS DOUBLE) / NULLIF(gp.games_played, 0) AS ga_per_game
FROM team_game_stats s LEFT JOIN gp ON s.season = gp.season AND s.team = gp.team
