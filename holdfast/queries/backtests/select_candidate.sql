-- Which saved model each fold picks on the later half of its own training dates.
-- uses: temporal_folds, labelled_grid, saved_model_scores, business_models
WITH halves AS (
    SELECT fold, t0, ntile(2) OVER (PARTITION BY fold ORDER BY t0) AS half
    FROM temporal_folds JOIN (SELECT DISTINCT t0 FROM labelled_grid) ON t0 <= train_end
), limits AS (
    SELECT fold, min(t0) FILTER (half = 2) - INTERVAL 60 DAY AS train_before FROM halves GROUP BY fold
), splits AS (
    SELECT
        fold,
        count(DISTINCT y) FILTER (t0 < train_before) < 2 OR count(*) FILTER (half = 2 AND y = 1) = 0 AS fallback
    FROM halves JOIN limits USING (fold) JOIN labelled_grid USING (t0)
    GROUP BY fold
), measured AS (
    SELECT fold, model_version, avg(week_precision) AS precision_at_k
    FROM (SELECT model_version, t0, avg(y) AS week_precision FROM saved_model_scores WHERE is_called GROUP BY ALL)
    JOIN halves USING (t0)
    JOIN splits USING (fold)
    WHERE half = 2 AND NOT fallback
    GROUP BY ALL
), compared AS (
    SELECT *, fallback OR precision_at_k >= max(precision_at_k) OVER (PARTITION BY fold) - 1e-12 AS is_best
    FROM (SELECT fold, fallback, model_version, created_at FROM splits, business_models)
    LEFT JOIN measured USING (fold, model_version)
)
SELECT
    fold,
    model_version AS candidate,
    precision_at_k,
    row_number() OVER (PARTITION BY fold ORDER BY is_best DESC, created_at, model_version) = 1 AS chosen,
    fallback
FROM compared
