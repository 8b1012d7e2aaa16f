-- Every game's points under the scoring rules, and with its bonuses, passes and turnovers too.
WITH credits AS (
    SELECT season, week, if(rule LIKE 'pass%', passer_player_id, receiver_player_id) AS gsis_id,
           rule, 1 AS n
    FROM (SELECT DISTINCT * FROM completed_passes WHERE season_type = 'REG')
    JOIN pass_lengths ON yards_gained BETWEEN shortest AND coalesce(longest, yards_gained)
                     AND (touchdown = 1 OR NOT contains(rule, '_td_'))
    UNION ALL
    SELECT season, week, unnest([
        {'gsis_id': player_id, 'rule': 'fum', 'n': (kind = 'fumble')::INT},
        {'gsis_id': player_id, 'rule': 'pass_int_td',
         'n': (kind = 'interception' AND touchdown = 1)::INT},
        {'gsis_id': recovered_by, 'rule': 'fum_rec', 'n': (kind = 'fumble')::INT},
        {'gsis_id': recovered_by, 'rule': 'fum_rec_td',
         'n': (kind = 'fumble' AND touchdown = 1)::INT},
        {'gsis_id': recovered_by, 'rule': 'fum_ret_yd', 'n': if(kind = 'fumble', return_yards, 0)}
    ], recursive := true)
    FROM (SELECT DISTINCT * FROM turnover_plays WHERE season_type = 'REG')
),
credited AS (
    SELECT season, week, gsis_id, rule, sum(n) AS credit FROM credits GROUP BY ALL
),
games AS (
    SELECT * EXCLUDE (weight), row_number() OVER () AS game,
           passing_first_downs + rushing_first_downs + receiving_first_downs AS first_downs,
           MAP {'bonus_fd_qb': if(position = 'QB', first_downs, 0),
                'bonus_fd_rb': if(position = 'RB', first_downs, 0),
                'bonus_fd_wr': if(position = 'WR', first_downs, 0),
                'bonus_fd_te': if(position = 'TE', first_downs, 0),
                'bonus_rec_yd_100': if(receiving_yards >= 100, 1, 0),
                'bonus_rec_yd_200': if(receiving_yards >= 200, 1, 0),
                'bonus_rush_rec_yd_100': if(rushing_yards + receiving_yards >= 100, 1, 0),
                'bonus_rush_rec_yd_200': if(rushing_yards + receiving_yards >= 200, 1, 0)}
               AS bonuses
    FROM game_amounts
),
terms AS (
    SELECT league_id, game, gsis_id, position, season, week, opponent_team, scores,
           weight::DECIMAL(18, 6) * CASE WHEN weight = 0 THEN 0
                                         WHEN scores THEN amounts[rule]
                                         WHEN map_contains(bonuses, rule) THEN bonuses[rule]
                                         ELSE coalesce(credit, 0) END::BIGINT AS points
    FROM games
    JOIN (SELECT r.* FROM scoring_rules r JOIN league_config USING (league_id) WHERE requested)
        ON weight != 0 OR rule = 'rec'
    LEFT JOIN credited USING (season, week, gsis_id, rule)
)
SELECT league_id, gsis_id, position, season, week, opponent_team,
       if(bool_or(scores AND points IS NULL), NULL, sum(points) FILTER (scores))::DOUBLE
           AS fantasy_points,
       if(bool_or(points IS NULL), NULL, sum(points))::DOUBLE AS total_points
FROM terms
GROUP BY league_id, game, gsis_id, position, season, week, opponent_team
