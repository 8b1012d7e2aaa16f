-- Each pick's value, and the best player not taken before it.
WITH picks AS (SELECT * FROM draft_state JOIN league_config USING (league_id) WHERE drafted),
fates AS (
    SELECT league_id, gsis_id, vor, overall_rank, pick_number AS went_at
    FROM all_boards LEFT JOIN picks USING (league_id, gsis_id)
)
SELECT p.league_id, pick_number, ceil(pick_number / league_size)::BIGINT AS draft_round, p.gsis_id,
       max(f.vor) FILTER (f.gsis_id = p.gsis_id) AS vor,
       arg_min(f.gsis_id, overall_rank) AS best_gsis_id, arg_min(f.vor, overall_rank) AS best_vor
FROM picks p
LEFT JOIN fates f ON f.league_id = p.league_id AND coalesce(went_at >= pick_number, true)
GROUP BY ALL
