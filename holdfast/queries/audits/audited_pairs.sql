-- The eligible pairs on the first date of each test period.
-- uses: eligible_pairs, temporal_folds
SELECT * FROM eligible_pairs WHERE t0 IN (SELECT test_start FROM temporal_folds)
