-- Held-out examples by tenth of predicted probability.
SELECT league_id, position, least(floor(p * 10), 9)::INT AS bin, count(*) AS n_rows,
       sum(boom)::BIGINT AS n_booms, avg(p) AS mean_prob
FROM held_out_predictions
GROUP BY ALL
