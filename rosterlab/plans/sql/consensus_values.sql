-- Each player's value and rank over all usable leagues.
SELECT gsis_id, position, display_name, count(*) AS n_leagues, round(avg(vor), 9) AS mean_vor,
       round(min(vor), 9) AS min_vor, round(max(vor), 9) AS max_vor,
       min(position_rank) AS best_rank, max(position_rank) AS worst_rank
FROM all_boards
GROUP BY ALL
