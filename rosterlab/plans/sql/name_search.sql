-- The board rows whose name contains a typed text.
SELECT league_id, search_text, gsis_id, position, display_name
FROM (SELECT DISTINCT league_id, search_text FROM typed_commands) JOIN player_vor USING (league_id)
WHERE contains(lower(display_name), search_text)
