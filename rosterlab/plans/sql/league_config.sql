-- The usable leagues with their starters per position.
SELECT league_id, name AS league_name, season, total_rosters AS league_size,
       len([s FOR s IN roster_positions IF s = 'QB'])::INT AS qb_starters,
       len([s FOR s IN roster_positions IF s = 'RB'])::INT AS rb_starters,
       len([s FOR s IN roster_positions IF s = 'WR'])::INT AS wr_starters,
       len([s FOR s IN roster_positions IF s = 'TE'])::INT AS te_starters,
       EXISTS (SELECT 1 FROM board_requests r WHERE r.league_id = l.league_id) AS requested
FROM league_reasons l
WHERE reason IS NULL
