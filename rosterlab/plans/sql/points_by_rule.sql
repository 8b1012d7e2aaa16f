-- The points that each paid rule awards, per league, season and position.
WITH scored AS (
    SELECT league_id, season, position, amounts, unnest(paid) AS p
    FROM game_amounts JOIN league_weights
      ON requested AND len([p FOR p IN paid IF amounts[p.rule] IS NULL]) = 0
)
SELECT league_id, season, position, p.rule AS rule, p.weight::DOUBLE AS weight,
       count(*) AS n_games, sum(amounts[p.rule])::BIGINT AS stat_total,
       sum(p.weight * amounts[p.rule])::DOUBLE AS points
FROM scored
GROUP BY ALL
