-- The distinct sets of scoring weights, and the leagues and formats that use each.
WITH systems AS (
    SELECT league_id, list(weight ORDER BY rule) AS weights,
           count_if(weight != 0)::INT AS n_live_rules,
           max(weight) FILTER (rule = 'rec') AS rec_weight,
           max(weight) FILTER (rule = 'pass_td') AS pass_td_weight
    FROM scoring_rules
    WHERE scores
    GROUP BY league_id
)
SELECT min(league_id) AS first_league_id, count(*) AS n_leagues,
       count(DISTINCT [league_size, qb_starters, rb_starters, wr_starters, te_starters])
           AS n_formats,
       n_live_rules, rec_weight, pass_td_weight
FROM systems JOIN league_config USING (league_id)
GROUP BY weights, n_live_rules, rec_weight, pass_td_weight
