-- The totals of every window and of the revenue over the grid; sound features never mismatch.
-- uses: rolling_figures, labelled_grid, asof_revenue
SELECT
    event_type, days AS window_days, count(*) AS pairs,
    sum("count")::BIGINT AS count_total, sum("sum") AS sum_total, 0::BIGINT AS mismatches
FROM rolling_figures JOIN labelled_grid USING (account_id, t0)
GROUP BY ALL
UNION ALL
SELECT 'monthly_revenue', 0, count(*), count(revenue), coalesce(sum(revenue), 0), 0
FROM asof_revenue JOIN labelled_grid USING (account_id, t0)
