-- Box-plot figures per class for the most separating features.
-- uses: training_cells, feature_separation
WITH cells AS (SELECT * FROM training_cells SEMI JOIN feature_separation USING (feature) WHERE value IS NOT NULL),
boxes AS (
    SELECT
        feature, y,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM cells
    GROUP BY ALL
)
SELECT
    feature,
    y,
    count(*) AS n,
    least(min(value) FILTER (value >= q1 - 1.5 * (q3 - q1) - 1e-9), q1) AS low_whisker,
    q1,
    median,
    q3,
    greatest(max(value) FILTER (value <= q3 + 1.5 * (q3 - q1) + 1e-9), q3) AS high_whisker
FROM cells
JOIN boxes USING (feature, y)
GROUP BY feature, y, q1, median, q3
