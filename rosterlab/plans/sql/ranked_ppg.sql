-- Points per game of the players with two scored games, ranked within their position.
SELECT league_id, requested, season, gsis_id, display_name, position,
       (sum(points) * 1000000)::DOUBLE / (count(points) * 1000000) AS fantasy_ppg,
       count(points) AS n_games,
       row_number() OVER (PARTITION BY league_id, season, position
                          ORDER BY fantasy_ppg DESC) AS place
FROM scored_games
GROUP BY league_id, requested, season, gsis_id, display_name, position
HAVING n_games >= 2
