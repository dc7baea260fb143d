-- The last Monday's features filled, compressed and scaled with training statistics.
-- uses: training_cells, scoring_cells
WITH scaling AS (
    SELECT feature, avg(x) AS centre, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
    FROM (SELECT feature, coalesce(sign(value) * ln(1 + abs(value)), 0) AS x FROM training_cells)
    GROUP BY feature
)
SELECT
    account_id,
    feature,
    coalesce(value, 0) AS linear_input,
    sign(linear_input) * ln(1 + abs(linear_input)) AS compressed,
    (compressed - centre) / spread AS scaled
FROM scoring_cells
LEFT JOIN scaling USING (feature)
