-- Per bookmaker and season: games quoted, quotes and mean overround.
SELECT o.bookmaker, g.season, count(DISTINCT o.game_id) AS games_quoted, count(*) AS quotes,
       avg(CASE WHEN o.home_implied_prob IS NOT NULL AND o.away_implied_prob IS NOT NULL
                THEN o.home_implied_prob + o.away_implied_prob END) AS avg_overround
FROM odds o JOIN games g ON o.game_id = g.game_id
GROUP BY 1, 2
