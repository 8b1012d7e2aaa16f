-- Each usable league's scoring rules of non-zero weight, as exact decimals.
SELECT league_id, requested,
       coalesce(list({'rule': rule, 'weight': weight::DECIMAL(18, 6)})
                FILTER (scores AND weight != 0), []) AS paid
FROM scoring_rules JOIN league_config USING (league_id)
GROUP BY ALL
