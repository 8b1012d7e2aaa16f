-- The points per game at each usable league's replacement ranks.
SELECT league_id, position, replacement_rank, count(gsis_id) AS pool_size,
       max(fantasy_ppg) FILTER (place = replacement_rank) AS replacement_ppg
FROM league_slots
LEFT JOIN (SELECT * FROM ranked_ppg WHERE season = 2025) USING (league_id, position)
GROUP BY ALL
