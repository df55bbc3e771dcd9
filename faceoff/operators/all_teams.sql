-- Distinct team codes from either side of any game.
SELECT home_team AS team FROM games
UNION
SELECT away_team FROM games
