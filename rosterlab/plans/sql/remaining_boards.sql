-- Every usable league's board without its drafted players.
SELECT *, row_number() OVER (PARTITION BY league_id, position
                             ORDER BY position_rank)::INT AS available_rank
FROM all_boards ANTI JOIN (SELECT * FROM draft_state WHERE drafted) USING (league_id, gsis_id)
