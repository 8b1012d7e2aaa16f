-- Who is drafted in each league, and in what order.
WITH folded AS (
    SELECT league_id, gsis_id, arg_max(action, seq) = 'draft' AS drafted, max(seq) AS last_seq,
           min(seq) FILTER (undrafts_from_here = 0) AS pick_seq
    FROM (SELECT *, count_if(action = 'undraft')
                    OVER (PARTITION BY league_id, gsis_id ORDER BY seq DESC) AS undrafts_from_here
          FROM draft_moves)
    GROUP BY ALL
)
SELECT *, if(drafted, row_number() OVER (PARTITION BY league_id, drafted ORDER BY pick_seq), NULL)
              AS pick_number
FROM folded
