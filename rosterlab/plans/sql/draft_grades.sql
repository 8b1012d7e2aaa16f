-- The value that each team took and could have taken, and its rank by what it passed up.
WITH teams AS (
    SELECT league_id, roster_id, count(*) AS n_picks, count(vor) AS n_valued,
           coalesce(sum(vor), 0) AS taken,
           coalesce(sum(best_vor) FILTER (vor IS NOT NULL), 0) AS available
    FROM pick_values
    JOIN draft_state USING (league_id, gsis_id)
    JOIN (SELECT DISTINCT league_id, seq AS pick_seq, roster_id FROM pick_owners)
        USING (league_id, pick_seq)
    WHERE roster_id IS NOT NULL
    GROUP BY ALL
)
SELECT league_id, roster_id, n_picks, n_valued, round(taken, 9) AS taken_vor,
       round(available, 9) AS available_vor,
       round(greatest(available - taken, 0) / nullif(n_valued, 0), 9) AS missed_per_pick,
       row_number() OVER (PARTITION BY league_id
                          ORDER BY missed_per_pick NULLS LAST, roster_id)::INT AS grade_rank
FROM teams
