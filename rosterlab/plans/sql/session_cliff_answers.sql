-- The cliffs among the players left at each cliffs command.
WITH drops AS (
    SELECT session_id, seq, b.position, league_size, display_name, row_number() OVER down AS place,
           (vor - lead(vor) OVER down)::DECIMAL(28, 9) AS gap,
           lead(display_name) OVER down AS next_name
    FROM judged_commands c JOIN all_boards b USING (league_id)
    WHERE verb = 'cliffs' AND outcome = 'ok' AND NOT EXISTS (
        SELECT 1 FROM drafted_sets d
        WHERE d.session_id = c.session_id AND d.seq = c.seq AND d.gsis_id = b.gsis_id)
    WINDOW down AS (PARTITION BY session_id, seq, b.position ORDER BY position_rank)
)
SELECT DISTINCT ON (session_id, seq, position)
    session_id, seq, position, place::INT AS cliff_rank, round(gap, 4)::DOUBLE AS cliff_size,
    ceil(place / league_size)::INT AS approx_round,
    display_name AS player_before_cliff, next_name AS player_after_cliff
FROM drops
WHERE place < 30 AND gap IS NOT NULL
ORDER BY gap DESC, place
