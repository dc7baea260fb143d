-- Precision, recall and ROC area per fold and scorer; the area comes from the positives' mean ranks.
-- uses: tested_rankings, precision_per_period
WITH ranked AS (
    SELECT
        fold,
        scorer,
        y,
        rank() OVER (PARTITION BY fold, scorer ORDER BY score)
            + (count(*) OVER (PARTITION BY fold, scorer, score) - 1) / 2 AS mean_rank
    FROM tested_rankings
), areas AS (
    SELECT
        fold,
        scorer,
        nullif(sum(y), 0) AS positives,
        (sum(y * mean_rank) - positives * (positives + 1) / 2) / (positives * nullif(sum(1 - y), 0)) AS roc_auc
    FROM ranked
    GROUP BY fold, scorer
)
SELECT
    fold, scorer, count(*) AS weeks,
    avg(week_precision) AS precision_at_k, sum(hits) / positives AS recall_at_k, roc_auc
FROM precision_per_period
JOIN areas USING (fold, scorer)
GROUP BY fold, scorer, positives, roc_auc
