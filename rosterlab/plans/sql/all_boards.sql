-- The whole board of every usable league.
SELECT * EXCLUDE (season) FROM season_values WHERE season = 2025
