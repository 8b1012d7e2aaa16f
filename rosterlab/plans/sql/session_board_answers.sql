-- The players that each valid board command lists.
SELECT session_id, seq,
       row_number() OVER (
           PARTITION BY session_id, seq
           ORDER BY if(sort_by = 'ex_value', ex_value, round(vor, 9)) DESC NULLS LAST,
                    b.gsis_id, b.position)::INT AS list_rank,
       b.gsis_id, position_rank, display_name, b.position, vor, ex_value, boom_prob, n_games
FROM judged_commands c JOIN scored_boards b USING (league_id)
WHERE verb = 'board' AND outcome = 'ok' AND upper(c.position) IN ('ALL', b.position)
  AND (show_drafted OR NOT EXISTS (
      SELECT 1 FROM drafted_sets d
      WHERE d.session_id = c.session_id AND d.seq = c.seq AND d.gsis_id = b.gsis_id))
QUALIFY list_rank <= coalesce(top_n, 15)
