-- The game with the smallest game_id.
SELECT * FROM games WHERE game_id = (SELECT min(game_id) FROM games)
