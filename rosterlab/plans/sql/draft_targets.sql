-- Each player's rank by a requested league's values against their rank in the market.
SELECT league_id, gsis_id, display_name, position, vor, avg_pick,
       row_number() OVER (PARTITION BY league_id ORDER BY overall_rank)::INT AS value_rank,
       row_number() OVER (PARTITION BY league_id
                          ORDER BY round(avg_pick, 9), gsis_id)::INT AS market_rank,
       market_rank - value_rank AS rank_gap
FROM (SELECT DISTINCT ON (league_id, gsis_id) *
      FROM all_boards
      WHERE requested
      ORDER BY overall_rank)
JOIN average_draft_position USING (gsis_id)
