-- Final regular-season schedule elements.
WITH scan AS (
  SELECT request_season, request_team, CAST(i - 1 AS INTEGER) AS game_pos,
         games[i].id AS id, games[i].season AS season, games[i].gameDate AS gameDate,
         games[i].gameType AS gameType, games[i].gameState AS gameState,
         games[i].homeTeam.abbrev AS home_abbrev, games[i].homeTeam.score AS home_score,
         games[i].awayTeam.abbrev AS away_abbrev, games[i].awayTeam.score AS away_score,
         games[i].gameOutcome.lastPeriodType AS last_period_type
  FROM (SELECT request_season, request_team, games, generate_subscripts(games, 1) AS i
        FROM schedules WHERE games IS NOT NULL))
SELECT * FROM scan WHERE gameType = 2 AND gameState IN ('OFF', 'FINAL')
