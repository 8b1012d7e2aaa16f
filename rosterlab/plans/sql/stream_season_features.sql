-- The features once both feeds have arrived.
SELECT * FROM season_features
