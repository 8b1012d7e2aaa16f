-- The rows to be scored, with the probability that their league's model gives them.
SELECT f.* EXCLUDE (n_games),
       1 / (1 + exp(-(intercept
           + coef_previous_season_vor * (previous_season_vor - means[1]) / scales[1]
           + coef_td_per_game * (td_per_game - means[2]) / scales[2]
           + coef_yox * (yox - means[3]) / scales[3]
           + coef_offensive_snap_share * (offensive_snap_share - means[4]) / scales[4]
           + coef_efficiency * (efficiency - means[5]) / scales[5]))) AS boom_prob,
       1 - boom_prob AS bust_prob,
       previous_season_vor + 0.15 * boom_prob * replacement_ppg AS ex_value
FROM live_features f
LEFT JOIN feature_scaling USING (league_id, position)
LEFT JOIN boom_models USING (league_id, position)
