-- The twelve features whose class means lie furthest apart, on a grid with both classes.
-- uses: training_cells
SELECT
    feature,
    avg(value) FILTER (y = 1) AS mean_lost,
    avg(value) FILTER (y = 0) AS mean_kept,
    stddev_samp(value) AS deviation,
    abs(mean_lost - mean_kept) / deviation AS separation
FROM training_cells
GROUP BY feature
HAVING min(value) < max(value) AND separation IS NOT NULL
ORDER BY round(separation, 9) DESC, feature
LIMIT 12
