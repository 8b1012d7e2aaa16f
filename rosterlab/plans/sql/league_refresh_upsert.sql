-- Each league as its newest valid answer has it, or else as the snapshot does.
WITH fetched AS (SELECT * FROM latest_answers WHERE endpoint = 'league')
SELECT league_id, j ->> 'name' AS name, j ->> 'season' AS season, j ->> 'sport' AS sport,
       try_cast(j ->> 'total_rosters' AS INT) AS total_rosters,
       (j -> 'roster_positions')::VARCHAR[] AS roster_positions,
       if(json_type(j, '$.scoring_settings') = 'OBJECT',
          len(json_keys(j, '$.scoring_settings')), NULL)::INT AS n_settings,
       (j ->> '$.scoring_settings.rec')::DOUBLE AS rec_weight, response_id,
       if(league_id IN (SELECT league_id FROM leagues), 'updated', 'inserted') AS origin
FROM fetched
UNION ALL
SELECT league_id, name, season, sport, total_rosters, roster_positions,
       cardinality(scoring_settings)::INT, scoring_settings['rec'], NULL, 'snapshot'
FROM league_reasons ANTI JOIN fetched USING (league_id)
