-- Drafts and undrafts per player and UTC day.
SELECT make_timestamp(epoch_us(event_time))::DATE AS event_day, gsis_id,
       count(*) FILTER (action = 'draft') AS n_drafts,
       count(*) FILTER (action = 'undraft') AS n_undrafts
FROM draft_moves
GROUP BY ALL
