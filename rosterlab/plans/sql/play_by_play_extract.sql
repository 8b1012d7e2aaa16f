-- The plays of the history seasons, unchanged.
SELECT * FROM play_by_play WHERE season BETWEEN 2019 AND 2025
