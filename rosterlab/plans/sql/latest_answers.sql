-- The newest valid answer of each league and endpoint.
SELECT league_id, endpoint, response_id, try_cast(body AS JSON) AS j
FROM api_responses
WHERE response_id IN (SELECT response_id FROM response_validation WHERE verdict = 'ok')
QUALIFY row_number() OVER (PARTITION BY league_id, endpoint
                           ORDER BY fetched_at DESC, response_id DESC) = 1
