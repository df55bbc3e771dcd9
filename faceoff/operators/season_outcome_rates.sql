-- Per season outcome rates over completed games.
SELECT season, count(*) AS games,
       count(*) FILTER (WHERE home_win) AS home_wins,
       count(*) FILTER (WHERE home_win) / count(*) AS home_win_rate,
       count(*) FILTER (WHERE coalesce(went_to_ot, false)) AS ot_games,
       count(*) FILTER (WHERE coalesce(went_to_ot, false)) / count(*) AS ot_rate,
       avg(home_score + away_score) AS avg_total_goals
FROM games WHERE home_win IS NOT NULL GROUP BY 1
