-- The leagues that cannot be valued.
SELECT league_id, name AS league_name, reason
FROM league_reasons
WHERE reason IS NOT NULL
