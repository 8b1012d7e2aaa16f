-- The paid settings that are not scoring rules.
SELECT rule, if(scores IS NULL, 'unknown', 'idle') AS kind, count(*) AS n_leagues,
       min(p.weight) AS min_weight, max(p.weight) AS max_weight
FROM paid_settings p LEFT JOIN scoring_rules USING (league_id, rule)
WHERE scores IS NOT TRUE
GROUP BY ALL
