-- The starters and replacement rank of every usable league at each position.
SELECT league_id, league_size, requested, position, starters,
       league_size::BIGINT * starters + 1 AS replacement_rank
FROM (SELECT *, unnest(['QB', 'RB', 'WR', 'TE']) AS position,
             unnest([qb_starters, rb_starters, wr_starters, te_starters]) AS starters
      FROM league_config)
