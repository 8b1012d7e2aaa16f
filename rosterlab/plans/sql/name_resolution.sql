-- Each typed name with its one match, or its candidates.
SELECT league_id, search_text,
       CASE count(m.gsis_id) WHEN 0 THEN 'no_match' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END
           AS status,
       count(m.gsis_id) AS n_matches,
       if(n_matches = 1, min(m.gsis_id), NULL) AS gsis_id,
       if(n_matches = 1, min(m.position), NULL) AS position,
       if(n_matches > 1, list(display_name ORDER BY display_name), []) AS candidates
FROM (SELECT DISTINCT league_id, search_text FROM typed_commands WHERE search_text IS NOT NULL)
LEFT JOIN name_search m USING (league_id, search_text)
GROUP BY league_id, search_text
