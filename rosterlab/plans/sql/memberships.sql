-- Distinct members of leagues, with each league's number of them.
SELECT league_id, user_id, count(*) OVER (PARTITION BY league_id) AS n_members
FROM (SELECT DISTINCT league_id, user_id FROM league_members)
