-- The board row that each player command asks for.
SELECT session_id, seq, gsis_id, position_rank, display_name, b.position, vor, ex_value, boom_prob,
       bust_prob, n_games, last_seq IS NOT NULL AS drafted
FROM judged_commands
JOIN scored_boards b USING (league_id, gsis_id)
LEFT JOIN drafted_sets USING (session_id, seq, gsis_id)
WHERE verb = 'player'
