-- The largest drop among the first 30 undrafted players of each league and position.
WITH drops AS (
    SELECT *, (vor - lead(vor) OVER down)::DECIMAL(28, 9) AS gap,
           lead(display_name) OVER down AS next_name
    FROM remaining_boards
    WINDOW down AS (PARTITION BY league_id, position ORDER BY available_rank)
)
SELECT DISTINCT ON (league_id, position)
    league_id, position, available_rank AS cliff_rank, round(gap, 4)::DOUBLE AS cliff_size,
    ceil(available_rank / league_size)::INT AS approx_round,
    display_name AS player_before_cliff, next_name AS player_after_cliff
FROM drops
WHERE available_rank < 30 AND gap IS NOT NULL
ORDER BY gap DESC, available_rank
