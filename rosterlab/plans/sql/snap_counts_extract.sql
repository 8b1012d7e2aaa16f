-- The snap counts of the history seasons, unchanged.
SELECT * FROM snap_counts WHERE season BETWEEN 2019 AND 2025
