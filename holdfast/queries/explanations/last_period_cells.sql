-- The feature values of the last labelled Monday.
-- uses: feature_cells, labelled_grid
SELECT * FROM feature_cells WHERE t0 = (SELECT max(t0) FROM labelled_grid)
