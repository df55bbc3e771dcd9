-- One copy per request season and id: first directory team, then array order.
WITH scan AS (
  SELECT request_season, request_team, CAST(i - 1 AS INTEGER) AS game_pos,
         games[i].id AS id, games[i].season AS season, games[i].gameDate AS gameDate,
         games[i].gameType AS gameType, games[i].gameState AS gameState,
         games[i].homeTeam.abbrev AS home_abbrev, games[i].homeTeam.score AS home_score,
         games[i].awayTeam.abbrev AS away_abbrev, games[i].awayTeam.score AS away_score,
         games[i].gameOutcome.lastPeriodType AS last_period_type
  FROM (SELECT request_season, request_team, games, generate_subscripts(games, 1) AS i
        FROM schedules WHERE games IS NOT NULL)),
f AS (SELECT * FROM scan WHERE gameType = 2 AND gameState IN ('OFF', 'FINAL')),
pos AS (SELECT abbr, min(team_pos) AS team_pos FROM team_directory GROUP BY abbr),
r AS (SELECT f.*, row_number() OVER (
        PARTITION BY f.request_season, f.id
        ORDER BY p.team_pos IS NULL, p.team_pos, f.request_team, f.game_pos) AS rn
      FROM f LEFT JOIN pos p ON p.abbr = f.request_team),
d AS (SELECT request_season, id, request_team, game_pos, season, gameDate, gameType, gameState,
             home_abbrev, home_score, away_abbrev, away_score, last_period_type
      FROM r WHERE rn = 1)
SELECT * FROM d
