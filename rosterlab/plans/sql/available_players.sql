-- The requested leagues' boards without their drafted players.
SELECT league_id, gsis_id, display_name, position, vor, n_games, position_rank, available_rank
FROM remaining_boards
WHERE requested
