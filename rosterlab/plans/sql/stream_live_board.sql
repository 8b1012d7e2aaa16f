-- Each league's 15 best undrafted players once all events have arrived.
SELECT league_id,
       row_number() OVER (PARTITION BY league_id ORDER BY overall_rank)::INT AS list_rank,
       gsis_id, display_name, position, position_rank, vor, n_games
FROM remaining_boards
QUALIFY list_rank <= 15
