-- Every game at a valued position, with the amounts that the scoring rules pay for.
SELECT *, MAP {
    'pass_yd': passing_yards, 'pass_td': passing_tds, 'pass_int': passing_interceptions,
    'pass_2pt': passing_2pt_conversions, 'pass_att': attempts, 'pass_cmp': completions,
    'pass_fd': passing_first_downs, 'pass_inc': passing_inc, 'pass_sack': sacks_suffered,
    'bonus_pass_yd_300': over_300_passing_yards, 'bonus_pass_yd_400': over_400_passing_yards,
    'bonus_pass_cmp_25': over_25_completions,
    'rush_yd': rushing_yards, 'rush_td': rushing_tds, 'rush_2pt': rushing_2pt_conversions,
    'rush_att': carries, 'rush_fd': rushing_first_downs,
    'bonus_rush_yd_100': over_100_rushing_yards, 'bonus_rush_yd_200': over_200_rushing_yards,
    'bonus_rush_att_20': over_20_carries,
    'rec': receptions, 'rec_yd': receiving_yards, 'rec_td': receiving_tds,
    'rec_2pt': receiving_2pt_conversions, 'rec_fd': receiving_first_downs,
    'bonus_rec_wr': wr_receptions, 'bonus_rec_rb': rb_receptions, 'bonus_rec_te': te_receptions,
    'fum_lost': fumbles_lost} AS amounts
FROM player_games
WHERE position IN ('QB', 'RB', 'WR', 'TE')
