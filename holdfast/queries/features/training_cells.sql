-- The feature values of the labelled pairs, with their label.
-- uses: feature_cells, labelled_grid
SELECT feature_cells.*, y FROM feature_cells JOIN labelled_grid USING (account_id, t0)
