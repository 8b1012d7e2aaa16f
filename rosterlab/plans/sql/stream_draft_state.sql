-- Who is drafted once all events have arrived.
SELECT league_id, gsis_id, drafted, last_seq FROM draft_state
