-- The weekly lines of the history seasons, unchanged.
SELECT * FROM weekly_stats WHERE season BETWEEN 2019 AND 2025
