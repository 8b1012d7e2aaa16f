-- The league table with full settings, after each league's newest valid answer.
WITH fetched AS (SELECT * FROM latest_answers WHERE endpoint = 'league')
SELECT league_id, j ->> 'name' AS name, j ->> 'season' AS season, j ->> 'sport' AS sport,
       (j ->> 'total_rosters')::INT AS total_rosters,
       (j -> 'roster_positions')::VARCHAR[] AS roster_positions,
       (j -> 'scoring_settings')::MAP(VARCHAR, DOUBLE) AS scoring_settings
FROM fetched
UNION ALL
SELECT league_id, name, season, sport, total_rosters, roster_positions, scoring_settings
FROM league_reasons ANTI JOIN fetched USING (league_id)
