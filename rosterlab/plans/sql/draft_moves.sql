-- The distinct events that draft or undraft a player.
SELECT DISTINCT * FROM draft_events WHERE gsis_id IS NOT NULL AND action IN ('draft', 'undraft')
