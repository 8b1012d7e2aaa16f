-- The requested leagues' values in the last season.
SELECT * EXCLUDE (season) FROM historical_vor WHERE season = 2025
