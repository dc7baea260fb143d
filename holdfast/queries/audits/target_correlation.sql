-- Each feature's correlation with the label.
-- uses: training_cells
SELECT
    feature,
    count(value) AS n,
    CASE WHEN min(value) < max(value) AND isfinite(corr(value, y)) THEN corr(value, y) END AS correlation,
    coalesce(abs(correlation) > 0.99, false) AS suspicious
FROM training_cells
GROUP BY feature
