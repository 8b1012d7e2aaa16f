-- The number of transitions and players for training and held out.
SELECT league_id, position, is_test, count(*) AS n_rows, count(DISTINCT gsis_id) AS n_players
FROM season_transitions
GROUP BY ALL
