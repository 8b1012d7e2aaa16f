-- The mean share of offensive snaps per regular season.
SELECT season, pfr_player_id,
       avg(offense_pct) FILTER (isfinite(offense_pct)) AS offensive_snap_share,
       count(*) FILTER (isfinite(offense_pct)) AS n_values
FROM snap_counts
WHERE game_type = 'REG' AND pfr_player_id IS NOT NULL
GROUP BY ALL
