-- Distinct full quotes with their delivery counts.
SELECT game_id, bookmaker, home_ml, away_ml, home_implied_prob, away_implied_prob, fetched_at,
       count(*) AS copies
FROM odds GROUP BY ALL
