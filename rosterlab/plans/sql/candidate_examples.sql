-- Transitions with the features of their earlier season, null features included.
SELECT league_id, season_n, gsis_id, t.display_name, position, pfr_id, draft_year,
       vor_n AS previous_season_vor, td_per_game, yox, offensive_snap_share, efficiency, boom,
       is_test,
       vor_n + td_per_game + yox + offensive_snap_share + efficiency IS NOT NULL AS is_complete
FROM season_transitions t JOIN season_features USING (gsis_id, position)
WHERE season = season_n
