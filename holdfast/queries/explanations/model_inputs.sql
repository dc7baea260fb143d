-- The feature values to score: those of the last Monday.
-- uses: scoring_cells
SELECT * FROM scoring_cells
