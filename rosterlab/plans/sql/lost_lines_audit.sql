-- What becomes of the weekly lines of each season.
WITH fates AS (
    SELECT season, player_id, copies,
           CASE WHEN season_type != 'REG' THEN 'not_regular'
                WHEN player_id IS NULL THEN 'no_player_id'
                WHEN copies IS NULL THEN 'not_in_crosswalk'
                WHEN p.gsis_id IS NULL THEN 'not_in_directory'
                WHEN last_season IS NULL OR last_season < season THEN 'inactive'
                WHEN copies > 1 THEN 'multiplied'
                ELSE 'kept' END AS fate
    FROM weekly_stats
    LEFT JOIN (SELECT gsis_id AS player_id, count(*) AS copies FROM player_ids GROUP BY ALL)
        USING (player_id)
    LEFT JOIN players p ON p.gsis_id = player_id
)
SELECT season, fate, count(*) AS n_lines, count(DISTINCT player_id) AS n_players,
       sum(if(fate IN ('multiplied', 'kept'), copies, 0))::BIGINT AS n_game_rows
FROM fates
GROUP BY ALL
