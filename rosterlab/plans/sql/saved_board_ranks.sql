-- The requested leagues' boards with each player's rank at their position.
SELECT league_id, gsis_id, display_name, position, fantasy_ppg, n_games, replacement_ppg, vor,
       position_rank
FROM all_boards
WHERE requested
