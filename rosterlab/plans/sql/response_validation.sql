-- The first check that each raw answer fails.
WITH parsed AS (
    SELECT *, try_cast(body AS JSON) AS j, json_extract(j, '$[*]') AS items FROM api_responses
)
SELECT response_id, league_id, endpoint,
    CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
         WHEN endpoint NOT IN ('league', 'rosters') THEN 'unknown_endpoint'
         WHEN j IS NULL THEN 'bad_json'
         WHEN json_type(j) != if(endpoint = 'league', 'OBJECT', 'ARRAY')
           OR len([r FOR r IN items IF json_type(r) IS DISTINCT FROM 'OBJECT']) > 0
            THEN 'wrong_shape'
         WHEN endpoint = 'league' AND (
                NOT list_has_all(json_keys(j), ['league_id', 'name', 'season', 'total_rosters',
                                                'roster_positions', 'scoring_settings'])
             OR NOT list_has_all(['NULL', 'VARCHAR'],
                                 json_type(j, ['$.league_id', '$.name', '$.season', '$.sport'])
                                 || json_type(j, '$.roster_positions[*]'))
             OR json_type(j, '$.total_rosters') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
             OR try_cast(j ->> 'total_rosters' AS DOUBLE) NOT BETWEEN -2147483648 AND 2147483647
             OR json_type(j, '$.roster_positions') NOT IN ('NULL', 'ARRAY')
             OR json_type(j, '$.scoring_settings') NOT IN ('NULL', 'OBJECT')
             OR NOT list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'],
                                 json_type(j, '$.scoring_settings.*')))
            THEN 'bad_field'
         WHEN len([r FOR r IN items
                   IF coalesce(json_type(r, '$.roster_id'), 'NULL') NOT IN ('BIGINT', 'UBIGINT')
                   OR json_type(r, '$.owner_id') NOT IN ('NULL', 'VARCHAR')
                   OR json_type(r, '$.players') NOT IN ('NULL', 'ARRAY')
                   OR NOT list_has_all(['NULL', 'VARCHAR'], json_type(r, '$.players[*]'))]) > 0
            THEN 'bad_field'
         ELSE 'ok' END AS verdict
FROM parsed
