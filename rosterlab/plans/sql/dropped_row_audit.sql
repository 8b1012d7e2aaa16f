-- The examples lost to null features, by feature.
SELECT league_id, count(*) AS n_before, count(*) FILTER (NOT is_complete) AS n_dropped,
       count(*) - count(yox) AS n_null_yox,
       count(*) - count(offensive_snap_share) AS n_null_snap_share,
       count(*) - count(efficiency) AS n_null_efficiency
FROM candidate_examples
GROUP BY ALL
