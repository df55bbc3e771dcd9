-- Batch games against the stored rows: inserts and changed columns.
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
  FROM n WHERE rn2 = 1)
SELECT b.game_id,
       CASE WHEN g.game_id IS NULL THEN 'insert' ELSE 'update' END AS change,
       CASE WHEN g.game_id IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([
         CASE WHEN b.season IS DISTINCT FROM g.season THEN 'season' END,
         CASE WHEN b.date IS DISTINCT FROM g.date THEN 'date' END,
         CASE WHEN b.home_team IS DISTINCT FROM g.home_team THEN 'home_team' END,
         CASE WHEN b.away_team IS DISTINCT FROM g.away_team THEN 'away_team' END,
         CASE WHEN b.home_score IS DISTINCT FROM g.home_score THEN 'home_score' END,
         CASE WHEN b.away_score IS DISTINCT FROM g.away_score THEN 'away_score' END,
         CASE WHEN b.home_win IS DISTINCT FROM g.home_win THEN 'home_win' END,
         CASE WHEN b.went_to_ot IS DISTINCT FROM g.went_to_ot THEN 'went_to_ot' END],
         lambda x: x IS NOT NULL) END AS changed_columns
FROM batch b LEFT JOIN games g ON g.game_id = b.game_id
WHERE g.game_id IS NULL
   OR b.season IS DISTINCT FROM g.season OR b.date IS DISTINCT FROM g.date
   OR b.home_team IS DISTINCT FROM g.home_team OR b.away_team IS DISTINCT FROM g.away_team
   OR b.home_score IS DISTINCT FROM g.home_score OR b.away_score IS DISTINCT FROM g.away_score
   OR b.home_win IS DISTINCT FROM g.home_win OR b.went_to_ot IS DISTINCT FROM g.went_to_ot
