-- The first 30 rows of every board.
SELECT league_id, overall_rank, gsis_id, display_name, position, fantasy_ppg, n_games,
       replacement_ppg, vor
FROM all_boards
WHERE overall_rank <= 30
