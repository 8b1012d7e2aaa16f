-- Replacement levels after the best non-starters fill REC_FLEX, FLEX and then SUPER_FLEX slots.
WITH pools AS (
    SELECT league_id, position, gsis_id, fantasy_ppg,
           row_number() OVER (PARTITION BY league_id, position
                              ORDER BY round(fantasy_ppg, 9) DESC, gsis_id) AS place
    FROM ranked_ppg
    WHERE season = 2025
),
bench AS (
    SELECT p.*, league_size::BIGINT * len([s FOR s IN roster_positions IF s = 'FLEX']) AS n_flex,
           league_size::BIGINT * len([s FOR s IN roster_positions IF s = 'REC_FLEX']) AS n_rec,
           league_size::BIGINT * len([s FOR s IN roster_positions IF s = 'SUPER_FLEX']) AS n_super
    FROM pools p JOIN league_slots USING (league_id, position) JOIN league_reasons USING (league_id)
    WHERE place >= replacement_rank
),
in_rec_flex AS (
    SELECT * FROM bench WHERE position IN ('WR', 'TE')
    QUALIFY row_number() OVER (PARTITION BY league_id
                               ORDER BY round(fantasy_ppg, 9) DESC, gsis_id, position) <= n_rec
),
waiting AS (SELECT * FROM bench ANTI JOIN in_rec_flex USING (league_id, position, gsis_id)),
in_flex AS (
    SELECT * FROM waiting WHERE position != 'QB'
    QUALIFY row_number() OVER (PARTITION BY league_id
                               ORDER BY round(fantasy_ppg, 9) DESC, gsis_id, position) <= n_flex
),
in_super_flex AS (
    SELECT * FROM waiting ANTI JOIN in_flex USING (league_id, position, gsis_id)
    QUALIFY row_number() OVER (PARTITION BY league_id
                               ORDER BY round(fantasy_ppg, 9) DESC, gsis_id, position) <= n_super
),
moved AS (
    SELECT league_id, position, replacement_ppg, count(gsis_id) AS flex_starters,
           replacement_rank + flex_starters AS place
    FROM replacement_levels
    LEFT JOIN (FROM in_rec_flex UNION ALL FROM in_flex UNION ALL FROM in_super_flex)
        USING (league_id, position)
    GROUP BY league_id, position, replacement_ppg, replacement_rank
)
SELECT league_id, position, replacement_ppg, flex_starters, place AS flex_replacement_rank,
       fantasy_ppg AS flex_replacement_ppg
FROM moved LEFT JOIN pools USING (league_id, position, place)
