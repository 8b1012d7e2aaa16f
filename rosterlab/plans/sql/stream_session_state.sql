-- Each session's drafted set after its last command.
SELECT session_id, league_id, gsis_id, last_seq
FROM drafted_sets
SEMI JOIN (SELECT session_id, league_id, max(seq) AS seq FROM session_commands GROUP BY ALL)
    USING (session_id, league_id, seq)
