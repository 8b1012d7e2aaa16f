-- The play awards that each requested league pays for, per player and season.
SELECT league_id, a.season, gsis_id, count(*) AS n_awards,
       sum(weight::DECIMAL(18, 6))::DOUBLE AS points
FROM play_awards a JOIN paid_settings USING (rule) JOIN league_config USING (league_id)
WHERE requested
GROUP BY ALL
