-- The five features' means and scales over each league's training rows at a position.
SELECT league_id, position, means, [if(d < 1e-9, 1, d) FOR d IN deviations] AS scales
FROM (SELECT league_id, position,
             [avg(previous_season_vor), avg(td_per_game), avg(yox), avg(offensive_snap_share),
              avg(efficiency)] AS means,
             [stddev_pop(previous_season_vor), stddev_pop(td_per_game), stddev_pop(yox),
              stddev_pop(offensive_snap_share), stddev_pop(efficiency)] AS deviations
      FROM training_table
      WHERE NOT is_test AND position != 'TE'
      GROUP BY ALL)
