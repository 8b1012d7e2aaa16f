-- The crosswalk rows that each player reaches through shared ids.
WITH RECURSIVE numbered AS MATERIALIZED (SELECT row_number() OVER () AS n, * FROM player_ids),
links AS (
    SELECT a.n, b.n AS other FROM numbered a JOIN numbered b USING (gsis_id)
    UNION SELECT a.n, b.n FROM numbered a JOIN numbered b USING (sleeper_id)
    UNION SELECT a.n, b.n FROM numbered a JOIN numbered b USING (pfr_id)
),
reached (player, n) AS (
    SELECT gsis_id, n FROM numbered WHERE gsis_id IS NOT NULL
    UNION SELECT player, other FROM reached JOIN links USING (n)
)
SELECT player AS gsis_id, min(r.gsis_id) AS cluster_id, count(DISTINCT r.gsis_id) AS n_players,
       count(*) AS n_rows
FROM reached JOIN numbered r USING (n)
GROUP BY player
