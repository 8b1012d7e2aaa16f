-- The league-independent features of each player's history seasons.
SELECT t.season, gsis_id, display_name, position, pfr_id, draft_year, n_games,
       total_tds / n_games AS td_per_game,
       t.season - coalesce(draft_year, rookie_season) AS yox,
       offensive_snap_share,
       CASE WHEN position = 'QB' AND attempts > 0 THEN passing_yards / attempts
            WHEN position = 'RB' AND carries > 0 THEN rushing_yards / carries
            WHEN position IN ('WR', 'TE') AND targets > 0 THEN receiving_yards / targets
       END AS efficiency
FROM season_totals t LEFT JOIN snap_share s ON s.season = t.season AND pfr_player_id = pfr_id
WHERE t.season BETWEEN 2019 AND 2025
