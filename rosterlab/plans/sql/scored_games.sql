-- Every game scored for the requested leagues, and the last season's for all usable leagues.
SELECT league_id, requested, gsis_id, display_name, position, season, week, opponent_team,
       if(list_count(terms) = len(terms), coalesce(list_sum(terms), 0), NULL) AS points
FROM (SELECT *, [p.weight * amounts[p.rule] FOR p IN paid] AS terms
      FROM game_amounts JOIN league_weights ON requested OR season = 2025)
