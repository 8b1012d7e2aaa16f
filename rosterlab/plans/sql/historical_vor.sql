-- The requested leagues' values in every history season.
SELECT league_id, season, gsis_id, display_name, position, fantasy_ppg, n_games, replacement_ppg,
       vor
FROM season_values
WHERE requested AND season BETWEEN 2019 AND 2025
