-- Each business model's score of every labelled pair, and whether it is among its week's calls.
-- uses: model_margins, labelled_grid
-- with business_models as applied_models
-- with training_cells as model_inputs
SELECT
    model_version,
    labelled_grid.*,
    score,
    row_number() OVER (PARTITION BY model_version, t0 ORDER BY score DESC, mrr DESC, account_id) <= 50 AS is_called
FROM model_margins
JOIN labelled_grid USING (account_id, t0)
