-- How one season's values relate to the next season's.
SELECT league_id, position, count(*) AS n_pairs,
       if(least(stddev_pop(vor_n), stddev_pop(vor_n1)) < 1e-9, NULL, corr(vor_n1, vor_n))
           AS correlation,
       if(stddev_pop(vor_n) < 1e-9, NULL, regr_slope(vor_n1, vor_n)) AS share_kept,
       avg(abs(vor_n1 - vor_n)) AS mean_abs_change
FROM season_transitions
GROUP BY ALL
