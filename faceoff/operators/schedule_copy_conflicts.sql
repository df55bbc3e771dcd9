-- Regular-season games whose copies disagree on state or score (pairwise).
WITH scan AS (
  SELECT request_season, request_team, CAST(i - 1 AS INTEGER) AS game_pos,
         games[i].id AS id, games[i].season AS season, games[i].gameDate AS gameDate,
         games[i].gameType AS gameType, games[i].gameState AS gameState,
         games[i].homeTeam.abbrev AS home_abbrev, games[i].homeTeam.score AS home_score,
         games[i].awayTeam.abbrev AS away_abbrev, games[i].awayTeam.score AS away_score,
         games[i].gameOutcome.lastPeriodType AS last_period_type
  FROM (SELECT request_season, request_team, games, generate_subscripts(games, 1) AS i
        FROM schedules WHERE games IS NOT NULL)),
r AS (SELECT * FROM scan WHERE gameType = 2),
c AS (SELECT DISTINCT a.request_season, a.id FROM r a JOIN r b
        ON a.request_season = b.request_season AND a.id = b.id
      WHERE a.gameState IS DISTINCT FROM b.gameState
         OR a.home_score IS DISTINCT FROM b.home_score
         OR a.away_score IS DISTINCT FROM b.away_score)
SELECT r.request_season, r.id, r.request_team, r.game_pos, r.gameState, r.home_score, r.away_score
FROM r JOIN c ON c.request_season = r.request_season AND c.id = r.id
