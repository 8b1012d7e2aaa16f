-- The ids of players active in the history seasons, by crosswalk position.
SELECT i.position, gsis_id
FROM player_ids i JOIN players USING (gsis_id)
WHERE last_season >= 2019 AND i.position IN ('QB', 'RB', 'WR', 'TE')
