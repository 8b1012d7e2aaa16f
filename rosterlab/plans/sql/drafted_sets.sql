-- For every command, the players in its session's drafted set once it has run.
SELECT session_id, league_id, c.seq, p.gsis_id, max(p.seq) AS last_seq
FROM judged_commands c JOIN judged_commands p USING (session_id, league_id)
WHERE p.seq <= c.seq AND p.outcome = 'ok' AND p.verb IN ('drafted', 'undraft')
GROUP BY ALL
HAVING arg_max(p.verb, p.seq) = 'drafted'
