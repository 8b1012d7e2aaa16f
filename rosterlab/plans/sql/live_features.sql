-- The last season's feature rows with their value in each requested league.
SELECT c.league_id, f.gsis_id, f.display_name, f.position, pfr_id, draft_year, f.n_games,
       vor AS previous_season_vor, td_per_game, yox, offensive_snap_share, efficiency,
       replacement_ppg
FROM season_features f
JOIN league_config c ON requested AND f.season = 2025
LEFT JOIN player_vor v
       ON v.league_id = c.league_id AND v.gsis_id = f.gsis_id AND v.position = f.position
