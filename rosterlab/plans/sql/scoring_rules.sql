-- The weight of every known rule in every usable league.
WITH known AS (
    SELECT league_id, true AS scores, unnest([
        'pass_yd', 'pass_td', 'pass_int', 'pass_2pt', 'pass_att', 'pass_cmp', 'pass_fd', 'pass_inc',
        'pass_sack', 'bonus_pass_yd_300', 'bonus_pass_yd_400', 'bonus_pass_cmp_25',
        'rush_yd', 'rush_td', 'rush_2pt', 'rush_att', 'rush_fd',
        'bonus_rush_yd_100', 'bonus_rush_yd_200', 'bonus_rush_att_20',
        'rec', 'rec_yd', 'rec_td', 'rec_2pt', 'rec_fd',
        'bonus_rec_wr', 'bonus_rec_rb', 'bonus_rec_te', 'fum_lost']) AS rule
    FROM league_config
    UNION ALL
    SELECT league_id, false, unnest([
        'pass_int_td', 'pass_td_40p', 'pass_td_50p', 'pass_cmp_40p', 'bonus_fd_qb', 'bonus_fd_rb',
        'rec_td_40p', 'rec_td_50p', 'rec_40p', 'rec_0_4', 'rec_5_9', 'rec_10_19', 'rec_20_29',
        'rec_30_39', 'bonus_rec_yd_100', 'bonus_rec_yd_200', 'bonus_rush_rec_yd_100',
        'bonus_rush_rec_yd_200', 'bonus_fd_wr', 'bonus_fd_te',
        'fum', 'fum_rec', 'fum_rec_td', 'fum_ret_yd'])
    FROM league_config
)
SELECT league_id, rule, coalesce(weight, 0) AS weight, scores
FROM known LEFT JOIN paid_settings USING (league_id, rule)
