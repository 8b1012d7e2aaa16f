-- The players on each roster, under their statistics id.
SELECT DISTINCT league_id, roster_id, gsis_id
FROM roster_players JOIN player_ids USING (sleeper_id)
WHERE gsis_id IS NOT NULL
