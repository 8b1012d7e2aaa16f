-- The best unrostered player per position of each league whose rosters are known.
SELECT DISTINCT ON (league_id, position)
    league_id, gsis_id, display_name, position, fantasy_ppg, n_games, replacement_ppg, vor,
    position_rank
FROM all_boards
SEMI JOIN roster_players USING (league_id)
ANTI JOIN rostered_players USING (league_id, gsis_id)
ORDER BY position_rank
