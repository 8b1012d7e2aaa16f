-- One row for each regular-season completion and each rule that it earns for a player.
SELECT season, week, posteam AS team, rule,
       if(rule LIKE 'pass%', passer_player_id, receiver_player_id) AS gsis_id
FROM (SELECT DISTINCT * FROM play_by_play)
JOIN pass_lengths
  ON yards_gained BETWEEN shortest AND coalesce(longest, yards_gained)
 AND (touchdown = 1 OR NOT contains(rule, '_td_'))
WHERE season_type = 'REG' AND play_type = 'pass' AND complete_pass = 1 AND gsis_id IS NOT NULL
