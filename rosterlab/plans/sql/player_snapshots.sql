-- Each player's last rolling average and highest boom probability.
SELECT DISTINCT ON (league_id, gsis_id)
    league_id, gsis_id, season, week AS recent_cache_week, rolling_avg, boom_prob, bust_prob
FROM rolling_points LEFT JOIN scored_players USING (league_id, gsis_id)
ORDER BY season DESC, week DESC, boom_prob DESC NULLS LAST
