-- The examples' features, scaled by the training rows.
SELECT league_id, season_n, gsis_id, position, pfr_id, draft_year, is_test,
       round((previous_season_vor - means[1]) / scales[1], 9) AS z_previous_season_vor,
       round((td_per_game - means[2]) / scales[2], 9) AS z_td_per_game,
       round((yox - means[3]) / scales[3], 9) AS z_yox,
       round((offensive_snap_share - means[4]) / scales[4], 9) AS z_offensive_snap_share,
       round((efficiency - means[5]) / scales[5], 9) AS z_efficiency
FROM training_table JOIN feature_scaling USING (league_id, position)
