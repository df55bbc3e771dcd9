-- Team-seasons with two or more stats rows.
SELECT season, team, count(*) AS rows, count(DISTINCT game_id) AS distinct_game_ids
FROM team_game_stats GROUP BY 1, 2 HAVING count(*) >= 2
