-- Points per game in each requested league and season.
SELECT * EXCLUDE (requested, place) FROM ranked_ppg WHERE requested
