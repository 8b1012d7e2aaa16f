-- The last delivered line of each player, game and team.
SELECT DISTINCT ON (player_id, season, week, team) *
FROM weekly_stats
WHERE player_id IS NOT NULL
ORDER BY loaded_at DESC, COLUMNS(* EXCLUDE (loaded_at)) DESC NULLS LAST
