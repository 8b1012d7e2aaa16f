-- Every account's leagues of the season being drafted.
SELECT user_id, username, display_name, league_id, name AS league_name,
       total_rosters AS league_size, roster_positions, n_members,
       count(*) OVER (PARTITION BY user_id) AS n_user_leagues
FROM memberships JOIN user_accounts USING (user_id) JOIN league_reasons USING (league_id)
WHERE sport = 'nfl' AND season = '2026'
