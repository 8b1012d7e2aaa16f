-- How many of a season's players the crosswalk and the snap counts reach.
SELECT y.season::INT AS season, count(gsis_id) AS n_rows, count(pfr_id) AS n_with_pfr_id,
       count(offensive_snap_share) AS n_with_snap_share,
       CASE WHEN n_with_pfr_id = 0 THEN 'error'
            WHEN n_with_snap_share = 0 THEN 'warning'
            ELSE 'ok' END AS status
FROM (SELECT season FROM weekly_stats UNION SELECT unnest(range(2019, 2026))) y
LEFT JOIN season_totals t ON t.season = y.season
LEFT JOIN snap_share s ON s.season = y.season AND pfr_player_id = pfr_id
GROUP BY y.season
