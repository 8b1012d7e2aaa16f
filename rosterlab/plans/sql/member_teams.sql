-- Each distinct member of a league with a team name.
SELECT DISTINCT league_id, user_id, display_name,
       coalesce(metadata.team_name, '(no team name set)') AS team_name
FROM league_members
