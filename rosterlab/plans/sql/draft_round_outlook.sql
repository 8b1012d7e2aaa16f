-- The best player that each draft leaves at each round of each requested league, averaged.
WITH picks AS (SELECT league_id AS draft, gsis_id, pick_number FROM draft_state WHERE drafted),
drafts AS (SELECT draft, count(*) AS n_picks FROM picks GROUP BY ALL),
turns AS (
    SELECT league_id, draft_round::INT AS draft_round, (draft_round - 1) * league_size AS k
    FROM (SELECT DISTINCT league_id, generate_subscripts(roster_positions, 1) AS draft_round
          FROM leagues)
    JOIN league_config USING (league_id)
    WHERE requested
),
offers AS (
    SELECT t.league_id, position, draft_round, d.draft,
           arg_min(b.gsis_id, overall_rank) AS gsis_id, arg_min(vor, overall_rank) AS vor
    FROM turns t
    JOIN drafts d ON n_picks > k
    JOIN all_boards b ON b.league_id = t.league_id AND position_rank <= k + 1
    LEFT JOIN picks p ON p.draft = d.draft AND p.gsis_id = b.gsis_id
    WHERE coalesce(pick_number > k, true)
    GROUP BY ALL
),
compared AS (
    SELECT *, count(*) OVER (PARTITION BY league_id, position, draft_round, gsis_id) AS n_alike,
           vor - lead(vor) OVER (PARTITION BY league_id, position, draft ORDER BY draft_round)
               AS fall
    FROM offers
)
SELECT league_id, position, draft_round, count(*) AS n_drafts, round(avg(vor), 9) AS mean_vor,
       first(gsis_id ORDER BY n_alike DESC, gsis_id) AS likely_gsis_id,
       round(avg(fall), 9) AS wait_cost
FROM compared
GROUP BY ALL
