-- Regular-season lines with their player's metadata and the derived statistics.
SELECT i.gsis_id, sleeper_id, w.team, w.position, age, height, weight, display_name, i.draft_year,
       pfr_id, rookie_season, w.* EXCLUDE (player_id, season_type, position, team, loaded_at),
       attempts - completions AS passing_inc,
       if(passing_yards >= 300, 1, 0) AS over_300_passing_yards,
       if(passing_yards >= 400, 1, 0) AS over_400_passing_yards,
       if(completions >= 25, 1, 0) AS over_25_completions,
       if(rushing_yards >= 100, 1, 0) AS over_100_rushing_yards,
       if(rushing_yards >= 200, 1, 0) AS over_200_rushing_yards,
       if(carries >= 20, 1, 0) AS over_20_carries,
       if(w.position = 'TE', receptions, 0) AS te_receptions,
       if(w.position = 'WR', receptions, 0) AS wr_receptions,
       if(w.position = 'RB', receptions, 0) AS rb_receptions,
       rushing_fumbles_lost + receiving_fumbles_lost + sack_fumbles_lost AS fumbles_lost,
       targets + carries AS opportunities
FROM weekly_stats w
JOIN player_ids i ON i.gsis_id = w.player_id
JOIN players p ON p.gsis_id = w.player_id AND p.last_season >= w.season
WHERE season_type = 'REG'
