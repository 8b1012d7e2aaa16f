-- The requested leagues' ranked boards with the scores of each player's likeliest variant.
SELECT DISTINCT ON (league_id, gsis_id, position) b.*, boom_prob, bust_prob, ex_value
FROM saved_board_ranks b LEFT JOIN scored_players USING (league_id, gsis_id, position)
ORDER BY boom_prob DESC NULLS LAST
