-- The best starting line-up of each roster.
WITH valued AS (
    SELECT DISTINCT ON (league_id, roster_id, gsis_id) *
    FROM rostered_players LEFT JOIN all_boards USING (league_id, gsis_id)
    ORDER BY overall_rank
),
lineups AS (
    SELECT *, row_number() OVER (PARTITION BY league_id, roster_id, position
                                 ORDER BY overall_rank) <= starters AS starts
    FROM valued
)
SELECT league_id, roster_id, count(gsis_id) AS n_players, count(vor) AS n_valued,
       count(*) FILTER (starts) AS n_starting,
       round(sum(if(starts, fantasy_ppg, 0)), 9) AS lineup_ppg,
       round(sum(if(starts, vor, 0)), 9) AS lineup_vor
FROM (SELECT DISTINCT league_id, roster_id FROM roster_players)
SEMI JOIN league_config USING (league_id)
LEFT JOIN lineups USING (league_id, roster_id)
GROUP BY ALL
