-- The scoring settings of usable leagues that are not zero at six decimals.
SELECT league_id, entry.key AS rule, round(entry.value, 6) AS weight
FROM (SELECT league_id, unnest(map_entries(scoring_settings)) AS entry
      FROM league_reasons
      WHERE reason IS NULL)
WHERE isfinite(entry.value) AND round(entry.value, 6) != 0
