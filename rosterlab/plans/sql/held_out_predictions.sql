-- The held-out examples that have a model, with its probability p.
SELECT t.*, 1 / (1 + exp(-(intercept
           + coef_previous_season_vor * (previous_season_vor - means[1]) / scales[1]
           + coef_td_per_game * (td_per_game - means[2]) / scales[2]
           + coef_yox * (yox - means[3]) / scales[3]
           + coef_offensive_snap_share * (offensive_snap_share - means[4]) / scales[4]
           + coef_efficiency * (efficiency - means[5]) / scales[5]))) AS p
FROM training_table t
JOIN feature_scaling USING (league_id, position)
JOIN boom_models USING (league_id, position)
WHERE is_test
