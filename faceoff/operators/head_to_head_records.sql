-- Meetings and wins per unordered pair of teams; a tie is an away win.
SELECT least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
       count(*) AS games,
       count(*) FILTER (WHERE (CASE WHEN home_win THEN home_team ELSE away_team END)
                              = least(home_team, away_team)) AS team_a_wins,
       count(*) FILTER (WHERE (CASE WHEN home_win THEN home_team ELSE away_team END)
                              = greatest(home_team, away_team)) AS team_b_wins
FROM games
WHERE home_win IS NOT NULL AND home_team <> away_team
GROUP BY 1, 2
