-- Each model's Brier score and log loss on the held-out season.
SELECT league_id, position, n_train, count(p) AS n_test,
       round(avg(pow(p - boom, 2)), 4) AS brier,
       round(avg(-ln(greatest(if(boom = 1, p, 1 - p), pow(2, -52))))
             FILTER (p IS NOT NULL), 4) AS log_loss
FROM boom_models LEFT JOIN held_out_predictions USING (league_id, position)
GROUP BY ALL
