-- The contributions per origin of every labelled pair.
-- uses: origin_contributions
-- with training_cells as model_inputs
SELECT * FROM origin_contributions
