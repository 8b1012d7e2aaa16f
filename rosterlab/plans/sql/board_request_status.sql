-- Each board request with its account and the first check that it fails.
WITH asked AS (
    SELECT *, (SELECT min(user_id) FROM user_accounts a
               WHERE lower(a.username) = lower(r.username)) AS user_id
    FROM board_requests r
)
SELECT request_id, user_id, league_id,
       CASE WHEN user_id IS NULL THEN 'unknown_user'
            WHEN NOT EXISTS (SELECT 1 FROM leagues l WHERE l.league_id = r.league_id
                             AND l.sport = 'nfl' AND l.season = r.season) THEN 'league_not_found'
            WHEN NOT EXISTS (SELECT 1 FROM league_members m WHERE m.league_id = r.league_id
                             AND m.user_id = r.user_id) THEN 'not_member'
            WHEN league_id NOT IN (SELECT league_id FROM league_config) THEN 'unusable_league'
            ELSE 'ok' END AS status
FROM asked r
