-- The features of the rows to be scored, in units of the training rows.
WITH scaled AS (
    SELECT league_id, position,
           unnest(['previous_season_vor', 'td_per_game', 'yox', 'offensive_snap_share',
                   'efficiency']) AS feature,
           round((unnest([previous_season_vor, td_per_game, yox, offensive_snap_share, efficiency])
                  - unnest(means)) / unnest(scales), 9) AS z
    FROM live_features JOIN feature_scaling USING (league_id, position)
    WHERE previous_season_vor + td_per_game + yox + offensive_snap_share + efficiency IS NOT NULL
)
SELECT league_id, position, feature, count(*) AS n_live, avg(z) AS mean_shift,
       stddev_pop(z) AS spread_ratio, avg((abs(z) > 3)::INT) AS outlier_share
FROM scaled
GROUP BY ALL
