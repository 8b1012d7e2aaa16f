-- How early and how often each player is drafted.
SELECT gsis_id, count(*) AS n_leagues, avg(pick_number) AS avg_pick, min(pick_number) AS min_pick,
       max(pick_number) AS max_pick,
       count(*) / (SELECT count(DISTINCT league_id) FROM draft_state WHERE drafted) AS drafted_share
FROM draft_state
WHERE drafted
GROUP BY gsis_id
