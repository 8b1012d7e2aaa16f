-- The first twelve players of every position of every board.
SELECT league_id, position_rank, gsis_id, display_name, position, fantasy_ppg, n_games,
       replacement_ppg, vor
FROM all_boards
WHERE position_rank <= 12
