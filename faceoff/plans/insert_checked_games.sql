-- Violations when appending the normalized schedule games to the stored games.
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
      FROM r WHERE rn = 1),
n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY request_season DESC) AS rn2 FROM d),
batch AS (
  SELECT CAST(id AS VARCHAR) AS game_id, CAST(season AS VARCHAR) AS season,
         CAST(strptime(gameDate, '%Y-%m-%d') AS DATE) AS date,
         home_abbrev AS home_team, away_abbrev AS away_team, home_score, away_score,
         home_score > away_score AS home_win,
         coalesce(last_period_type IN ('OT', 'SO'), false) AS went_to_ot
  FROM n WHERE rn2 = 1),
k AS (SELECT game_id FROM batch WHERE game_id IS NOT NULL GROUP BY game_id HAVING count(*) > 1
      UNION SELECT game_id FROM games WHERE game_id IS NOT NULL)
SELECT game_id, season, date, home_team, away_team, 'null_required' AS reason FROM batch
WHERE game_id IS NULL OR season IS NULL OR date IS NULL OR home_team IS NULL OR away_team IS NULL
UNION ALL
SELECT b.game_id, b.season, b.date, b.home_team, b.away_team, 'duplicate_key'
FROM batch b WHERE b.game_id IN (SELECT game_id FROM k)
