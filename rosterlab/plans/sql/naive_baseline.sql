-- The held-out scores of always predicting the training boom rate.
WITH rates AS (
    SELECT league_id, position, count(*) AS n_train, avg(boom) AS boom_rate,
           least(greatest(boom_rate, pow(2, -52)), 1 - pow(2, -52)) AS p
    FROM training_table
    WHERE NOT is_test
    GROUP BY league_id, position
)
SELECT league_id, position, n_train, count(boom) AS n_test, boom_rate,
       avg(pow(boom_rate - boom, 2)) AS brier,
       avg(-ln(CASE boom WHEN 1 THEN p WHEN 0 THEN 1 - p END)) AS log_loss
FROM rates LEFT JOIN (SELECT * FROM training_table WHERE is_test) USING (league_id, position)
GROUP BY ALL
