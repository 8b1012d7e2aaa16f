-- The values once all lines have arrived.
SELECT * FROM historical_vor
