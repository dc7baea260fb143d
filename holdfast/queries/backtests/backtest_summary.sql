-- Means over the folds per scorer, with the lift over the revenue ranking.
-- uses: backtest_saved_models
SELECT
    scorer,
    avg(measured.precision_at_k) AS precision_at_k,
    stddev_pop(measured.precision_at_k) AS precision_at_k_std,
    avg(recall_at_k) AS recall_at_k,
    avg(roc_auc) AS roc_auc,
    avg(test_positive_rate) AS base_rate,
    count(*) AS folds,
    avg(measured.precision_at_k)
        / (SELECT nullif(avg(precision_at_k), 0) FROM backtest_saved_models WHERE scorer = 'revenue')
        AS lift_vs_revenue,
    'business' AS source_label,
    false AS is_synthetic
FROM backtest_saved_models AS measured
GROUP BY scorer
