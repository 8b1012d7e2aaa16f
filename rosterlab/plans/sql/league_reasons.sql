-- Every league once, with the reason it cannot be valued, if any.
SELECT DISTINCT ON (league_id)
    *,
    CASE WHEN sport != 'nfl' THEN 'other_sport'
         WHEN total_rosters IS NULL OR total_rosters < 1 THEN 'no_teams'
         WHEN roster_positions IS NULL THEN 'no_roster_positions'
         WHEN scoring_settings IS NULL THEN 'no_scoring_settings' END AS reason
FROM leagues
