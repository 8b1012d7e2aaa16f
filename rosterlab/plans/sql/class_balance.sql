-- The share of booms and of other examples among the training transitions.
SELECT league_id, position, boom, count(*) AS n_rows,
       n_rows / sum(n_rows) OVER (PARTITION BY league_id, position) AS share
FROM season_transitions
WHERE NOT is_test
GROUP BY league_id, position, boom
