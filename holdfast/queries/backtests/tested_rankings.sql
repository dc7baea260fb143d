-- Each fold's test rows as scored by every saved model and by revenue.
-- uses: saved_model_scores, labelled_grid, temporal_folds
SELECT fold, scored.*
FROM (
    SELECT model_version AS scorer, account_id, t0, y, mrr, score FROM saved_model_scores
    UNION ALL
    SELECT 'revenue', account_id, t0, y, mrr, mrr FROM labelled_grid
) AS scored
JOIN temporal_folds ON t0 BETWEEN test_start AND test_end
