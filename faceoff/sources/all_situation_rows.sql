-- Summary lines of the all-situations split.
SELECT request_season, source_file, file_row, team, goalsFor, goalsAgainst, shotsOnGoalFor,
       shotsOnGoalAgainst, corsiPercentage, xGoalsPercentage, highDangerShotsFor,
       highDangerShotsAgainst
FROM team_summaries WHERE situation = 'all'
