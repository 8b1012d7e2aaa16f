-- Values over replacement, with each row's place in its position and on its whole board.
WITH valued AS (
    SELECT p.* EXCLUDE (place), league_size, starters,
           max(if(place = replacement_rank, fantasy_ppg, NULL))
               OVER (PARTITION BY league_id, season, position) AS replacement_ppg,
           fantasy_ppg - replacement_ppg AS vor
    FROM ranked_ppg p JOIN league_slots USING (league_id, position)
)
SELECT *,
       row_number() OVER (PARTITION BY league_id, season, position
                          ORDER BY round(vor, 9) DESC, gsis_id)::INT AS position_rank,
       row_number() OVER (PARTITION BY league_id, season
                          ORDER BY round(vor, 9) DESC, gsis_id, position)::INT AS overall_rank
FROM valued
WHERE vor IS NOT NULL
