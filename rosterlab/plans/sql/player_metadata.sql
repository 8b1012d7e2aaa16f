-- The crosswalk rows of recently active players.
SELECT gsis_id, sleeper_id, team, i.position, age, height, weight, display_name, i.draft_year,
       pfr_id, rookie_season
FROM player_ids i JOIN players USING (gsis_id)
WHERE last_season > 2023
