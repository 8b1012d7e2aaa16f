-- The 20 best modelled players of each requested league by expected value.
SELECT league_id,
       row_number() OVER (PARTITION BY league_id
                          ORDER BY ex_value DESC NULLS LAST, gsis_id, position)::INT AS list_rank,
       gsis_id, display_name, position, vor, boom_prob, bust_prob, ex_value
FROM scored_boards
WHERE position != 'TE'
QUALIFY list_rank <= 20
