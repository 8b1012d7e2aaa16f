-- How the 20 held-out players that each upside weight favours did a season later.
WITH candidates AS (
    SELECT h.*, replacement_ppg, vor_n1, unnest([0, 15, 30, 60, 100]) AS weight_pct
    FROM held_out_predictions h
    JOIN season_transitions USING (league_id, season_n, gsis_id, position)
    JOIN historical_vor USING (league_id, gsis_id, position)
    WHERE season = 2024
),
picked AS (
    SELECT *, previous_season_vor + weight_pct / 100 * p * replacement_ppg AS score
    FROM candidates
    QUALIFY row_number() OVER (PARTITION BY league_id, weight_pct
                               ORDER BY round(score, 9) DESC, gsis_id, position) <= 20
)
SELECT league_id, weight_pct, count(*)::INT AS n_picked, sum(boom)::INT AS n_booms,
       avg(vor_n1) AS mean_next_vor
FROM picked
GROUP BY ALL
