-- Every command's outcome, and the size of the drafted set after it.
SELECT session_id, seq, league_id, outcome, c.gsis_id, count(d.gsis_id) AS n_drafted
FROM judged_commands c LEFT JOIN drafted_sets d USING (session_id, league_id, seq)
GROUP BY ALL
