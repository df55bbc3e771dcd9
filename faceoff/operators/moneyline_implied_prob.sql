-- Moneylines converted to implied probabilities.
WITH p AS (
  SELECT game_id, bookmaker, fetched_at, home_ml, away_ml,
         CASE WHEN home_ml <= -100 THEN -home_ml / (-home_ml + 100.0)
              WHEN home_ml >= 100 THEN 100.0 / (home_ml + 100) END AS home_ml_prob,
         CASE WHEN away_ml <= -100 THEN -away_ml / (-away_ml + 100.0)
              WHEN away_ml >= 100 THEN 100.0 / (away_ml + 100) END AS away_ml_prob
  FROM odds)
SELECT p.*, home_ml_prob + away_ml_prob AS overround FROM p
