-- Consecutive seasons of six games or more, labelled by the gain in value.
SELECT league_id, a.season AS season_n, gsis_id, display_name, position, a.vor AS vor_n,
       a.n_games AS n_games_n, b.vor AS vor_n1, b.n_games AS n_games_n1,
       (round(b.vor - a.vor, 9) > 3)::INT AS boom, a.season = 2024 AS is_test
FROM historical_vor a JOIN historical_vor b USING (league_id, gsis_id, display_name, position)
WHERE b.season = a.season + 1 AND a.n_games >= 6 AND b.n_games >= 6
