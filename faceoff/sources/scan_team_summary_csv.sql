-- Summary lines, listed columns, text unchanged.
SELECT request_season, source_file, file_row, team, situation, goalsFor, goalsAgainst,
       shotsOnGoalFor, shotsOnGoalAgainst, corsiPercentage, xGoalsPercentage,
       highDangerShotsFor, highDangerShotsAgainst
FROM team_summaries
