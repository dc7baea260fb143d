-- Each saved model and the revenue ranking, measured on every fold.
-- uses: ranking_measures, temporal_folds
SELECT
    fold, scorer, test_start, test_end, train_rows, train_positives, test_rows,
    test_positives / test_rows AS test_positive_rate, precision_at_k, recall_at_k, roc_auc
FROM ranking_measures
JOIN temporal_folds USING (fold)
