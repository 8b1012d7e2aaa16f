-- The entries of each league's newest valid rosters.
WITH rosters AS (
    SELECT league_id, (r ->> 'roster_id')::BIGINT AS roster_id, r ->> 'owner_id' AS owner_id,
           coalesce((r -> 'players')::VARCHAR[], []) AS entries
    FROM (SELECT league_id, unnest(json_extract(j, '$[*]')) AS r
          FROM latest_answers
          WHERE endpoint = 'rosters')
)
SELECT league_id, roster_id, owner_id, generate_subscripts(entries, 1)::INT AS slot,
       unnest(entries) AS sleeper_id
FROM rosters
UNION ALL
SELECT league_id, roster_id, owner_id, 0, NULL FROM rosters WHERE len(entries) = 0
