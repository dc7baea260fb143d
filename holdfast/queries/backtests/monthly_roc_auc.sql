-- Each saved model's exact ROC area per month, which roc_auc_approx estimates.
-- uses: saved_model_scores
WITH ranked AS (
    SELECT
        model_version,
        date_trunc('month', t0)::DATE AS grid_month,
        y,
        rank() OVER (PARTITION BY model_version, grid_month ORDER BY score)
            + (count(*) OVER (PARTITION BY model_version, grid_month, score) - 1) / 2 AS mean_rank
    FROM saved_model_scores
)
SELECT
    model_version,
    grid_month,
    count(*) FILTER (y = 1) AS positives,
    count(*) FILTER (y = 0) AS negatives,
    (sum(y * mean_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM ranked
GROUP BY model_version, grid_month
