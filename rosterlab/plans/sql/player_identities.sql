-- One record per pair of statistics id and platform id.
SELECT DISTINCT ON (gsis_id, sleeper_id) gsis_id, sleeper_id, display_name, position, team
FROM player_metadata
ORDER BY position NULLS LAST, team NULLS LAST
