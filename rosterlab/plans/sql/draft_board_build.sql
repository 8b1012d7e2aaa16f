-- The scored boards of the leagues with a valid request.
SELECT * EXCLUDE (position_rank)
FROM scored_boards
WHERE league_id IN (SELECT league_id FROM board_request_status WHERE status = 'ok')
