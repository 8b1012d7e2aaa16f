-- Each week's mean points and their four-week average.
SELECT league_id, gsis_id, season, week, round(mean, 9) AS week_points,
       (count(mean) OVER recent)::INT AS n_weeks, round(avg(mean) OVER recent, 9) AS rolling_avg
FROM (SELECT league_id, gsis_id, season, week, avg(fantasy_points) AS mean
      FROM game_points
      GROUP BY ALL)
WINDOW recent AS (PARTITION BY league_id, gsis_id, season ORDER BY week RANGE 3 PRECEDING)
