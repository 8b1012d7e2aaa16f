-- The examples that have all five features.
SELECT * EXCLUDE (is_complete) FROM candidate_examples WHERE is_complete
