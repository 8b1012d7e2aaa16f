-- Rushing and receiving lines added up from the plays, compared with the corrected feed.
WITH rebuilt AS (
    SELECT if(play_type = 'run', rusher_player_id, receiver_player_id) AS player_id, season, week,
           posteam AS team,
           count(*) FILTER (play_type = 'run') AS carries,
           coalesce(sum(yards_gained) FILTER (play_type = 'run'), 0)::BIGINT AS rushing_yards,
           count(*) FILTER (play_type = 'pass') AS targets,
           count(*) FILTER (play_type = 'pass' AND complete_pass = 1) AS receptions,
           coalesce(sum(yards_gained) FILTER (play_type = 'pass' AND complete_pass = 1), 0)::BIGINT
               AS receiving_yards
    FROM (SELECT DISTINCT * FROM play_by_play)
    WHERE play_type IN ('run', 'pass') AND posteam IS NOT NULL AND player_id IS NOT NULL
    GROUP BY ALL
)
SELECT r.*,
       CASE WHEN w.loaded_at IS NULL THEN 'no_line'
            WHEN r.carries = w.carries AND r.rushing_yards = w.rushing_yards
             AND r.targets = w.targets AND r.receptions = w.receptions
             AND r.receiving_yards = w.receiving_yards THEN 'match'
            ELSE 'differs' END AS status
FROM rebuilt r LEFT JOIN weekly_stats_upsert w USING (player_id, season, week, team)
