-- Rows per stored table and season after both default loads.
WITH scan AS (
  SELECT request_season, request_team, CAST(i - 1 AS INTEGER) AS game_pos,
         games[i].id AS id, games[i].season AS season, games[i].gameDate AS gameDate,
         games[i].gameType AS gameType, games[i].gameState AS gameState,
         games[i].homeTeam.abbrev AS home_abbrev, games[i].homeTeam.score AS home_score,
         games[i].awayTeam.abbrev AS away_abbrev, games[i].awayTeam.score AS away_score,
         games[i].gameOutcome.lastPeriodType AS last_period_type
  FROM (SELECT request_season, request_team, games, generate_subscripts(games, 1) AS i
        FROM schedules WHERE games IS NOT NULL)),
f AS (SELECT * FROM scan WHERE gameType = 2 AND gameState IN ('OFF', 'FINAL') AND request_season IN ('20212022', '20222023', '20232024', '20242025', '20252026')),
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
a AS (SELECT * FROM team_summaries WHERE situation = 'all' AND request_season IN ('20212022', '20222023', '20232024', '20242025', '20252026')),
lr AS (SELECT *, row_number() OVER (PARTITION BY request_season, team
                                     ORDER BY source_file DESC, file_row DESC) AS rn
       FROM a),
sbatch AS (
  SELECT request_season || '_' || team AS game_id, team, request_season AS season,
         CAST(NULL AS BOOLEAN) AS is_home,
         CAST(trunc(CAST(coalesce(goalsFor, '') AS DOUBLE)) AS INTEGER) AS goals_for,
         CAST(trunc(CAST(coalesce(goalsAgainst, '') AS DOUBLE)) AS INTEGER) AS goals_against,
         CAST(trunc(CAST(coalesce(shotsOnGoalFor, '') AS DOUBLE)) AS INTEGER) AS shots_for,
         CAST(trunc(CAST(coalesce(shotsOnGoalAgainst, '') AS DOUBLE)) AS INTEGER) AS shots_against,
         CASE WHEN NOT isnan(TRY_CAST(corsiPercentage AS DOUBLE)) THEN TRY_CAST(corsiPercentage AS DOUBLE) END AS cf_pct,
         CASE WHEN NOT isnan(TRY_CAST(xGoalsPercentage AS DOUBLE)) THEN TRY_CAST(xGoalsPercentage AS DOUBLE) END AS xgf_pct,
         CASE WHEN NOT isnan(TRY_CAST(highDangerShotsFor AS DOUBLE)) THEN TRY_CAST(highDangerShotsFor AS DOUBLE) END AS hdcf,
         CASE WHEN NOT isnan(TRY_CAST(highDangerShotsAgainst AS DOUBLE)) THEN TRY_CAST(highDangerShotsAgainst AS DOUBLE) END AS hdca
  FROM lr WHERE rn = 1)
, g2 AS (SELECT * FROM games WHERE game_id NOT IN (SELECT game_id FROM batch)
         UNION ALL SELECT * FROM batch),
  s2 AS (SELECT * FROM team_game_stats s
         WHERE NOT EXISTS (SELECT 1 FROM sbatch b WHERE b.game_id = s.game_id AND b.team = s.team)
         UNION ALL SELECT * FROM sbatch)
SELECT 'games' AS table_name, season, count(*) AS rows FROM g2 GROUP BY 2
UNION ALL
SELECT 'team_game_stats', season, count(*) FROM s2 GROUP BY 2
UNION ALL
-- A malformed kept count fails the whole run.
SELECT 'team_game_stats', season, CAST(error('malformed summary count') AS BIGINT) FROM sbatch
WHERE goals_for IS NULL OR goals_against IS NULL OR shots_for IS NULL OR shots_against IS NULL
