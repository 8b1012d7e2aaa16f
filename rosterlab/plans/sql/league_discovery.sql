-- The leagues that requesting accounts reach through shared members, with the fewest hops.
WITH RECURSIVE found (league_id, hops) USING KEY (league_id) AS (
    SELECT DISTINCT league_id, 1
    FROM memberships
    WHERE user_id IN (SELECT user_id FROM board_request_status)
    UNION ALL
    SELECT DISTINCT there.league_id, hops + 1
    FROM found JOIN memberships here USING (league_id) JOIN memberships there USING (user_id)
    WHERE there.league_id NOT IN (SELECT league_id FROM recurring.found)
)
SELECT DISTINCT league_id, hops, n_members
FROM found JOIN memberships USING (league_id)
