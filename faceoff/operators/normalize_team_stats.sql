-- All-situation summary lines as team_game_stats rows; the last line per key wins.
WITH
a AS (SELECT * FROM team_summaries WHERE situation = 'all' ),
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
SELECT * FROM sbatch
