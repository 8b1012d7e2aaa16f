-- The games of the players on any roster.
SELECT * FROM player_games SEMI JOIN rostered_players USING (gsis_id)
