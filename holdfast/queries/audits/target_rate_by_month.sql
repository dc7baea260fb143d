-- The share of departures per month of the grid.
-- uses: labelled_grid
SELECT
    date_trunc('month', t0)::DATE AS grid_month,
    count(*) AS pairs, sum(y)::BIGINT AS positives, avg(y) AS positive_rate
FROM labelled_grid
GROUP BY ALL
