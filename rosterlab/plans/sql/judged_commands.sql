-- Every command with its outcome and, if that is ok, the player it names.
SELECT c.*, verb IN ('player', 'drafted', 'undraft') AS takes_name,
    CASE WHEN has_board IS NULL THEN 'no_board'
         WHEN seq > min(if(verb IN ('exit', 'quit'), seq, NULL))
                    OVER (PARTITION BY session_id, league_id) THEN 'after_exit'
         WHEN verb = 'board' THEN if(upper(c.position) IN ('ALL', 'QB', 'RB', 'WR', 'TE')
                                     AND (sort_by IS NULL OR sort_by IN ('vor', 'ex_value'))
                                     AND (top_n IS NULL OR top_n >= 0), 'ok', 'bad_arguments')
         WHEN takes_name AND search_text IS NULL THEN 'bad_arguments'
         WHEN takes_name THEN if(status = 'resolved', 'ok', status)
         WHEN verb IN ('cliffs', 'help', 'exit', 'quit') THEN 'ok'
         ELSE 'unknown_command' END AS outcome,
    if(takes_name AND outcome = 'ok', r.gsis_id, NULL) AS gsis_id
FROM typed_commands c
LEFT JOIN name_resolution r USING (league_id, search_text)
LEFT JOIN (SELECT DISTINCT league_id, true AS has_board FROM player_vor) USING (league_id)
