-- Rolling figures of every account on the first of every month.
-- uses: rolling_figures
-- with monthly_pairs as eligible_pairs
SELECT
    account_id,
    t0,
    event_type,
    max("count") FILTER (days = 7) AS count_7d,
    max(trend_count) FILTER (days = 7) AS trend_count_7d,
    max("sum") FILTER (days = 7) AS sum_7d,
    max(trend_sum) FILTER (days = 7) AS trend_sum_7d,
    max("count") FILTER (days = 30) AS count_30d,
    max(trend_count) FILTER (days = 30) AS trend_count_30d,
    max("sum") FILTER (days = 30) AS sum_30d,
    max(trend_sum) FILTER (days = 30) AS trend_sum_30d,
    max("count") FILTER (days = 90) AS count_90d,
    max(trend_count) FILTER (days = 90) AS trend_count_90d,
    max("sum") FILTER (days = 90) AS sum_90d,
    max(trend_sum) FILTER (days = 90) AS trend_sum_90d
FROM rolling_figures
GROUP BY ALL
