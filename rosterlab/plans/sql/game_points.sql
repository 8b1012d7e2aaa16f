-- Every game's points in each requested league.
SELECT league_id, gsis_id, position, season, week, opponent_team, points::DOUBLE AS fantasy_points
FROM scored_games
WHERE requested
