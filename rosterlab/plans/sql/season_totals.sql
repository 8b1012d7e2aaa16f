-- Each player's games summed by season, position and crosswalk variant.
SELECT season, gsis_id, display_name, position, pfr_id, draft_year, rookie_season,
       count(*) AS n_games,
       coalesce(sum(passing_tds + rushing_tds + receiving_tds), 0)::BIGINT AS total_tds,
       coalesce(sum(passing_yards), 0)::BIGINT AS passing_yards,
       coalesce(sum(attempts), 0)::BIGINT AS attempts,
       coalesce(sum(rushing_yards), 0)::BIGINT AS rushing_yards,
       coalesce(sum(carries), 0)::BIGINT AS carries,
       coalesce(sum(receiving_yards), 0)::BIGINT AS receiving_yards,
       coalesce(sum(targets), 0)::BIGINT AS targets
FROM player_games
GROUP BY ALL
