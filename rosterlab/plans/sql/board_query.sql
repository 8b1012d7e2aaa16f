-- The 15 most valuable undrafted players of each requested league, with their scores.
SELECT league_id,
       row_number() OVER (PARTITION BY league_id
                          ORDER BY round(vor, 9) DESC, gsis_id, position)::INT AS list_rank,
       gsis_id, position_rank, display_name, position, vor, ex_value, boom_prob, n_games
FROM scored_boards ANTI JOIN (SELECT * FROM draft_state WHERE drafted) USING (league_id, gsis_id)
QUALIFY list_rank <= 15
