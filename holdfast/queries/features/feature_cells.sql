-- Every feature of every eligible pair, one value per row.
-- uses: rolling_figures, flow_types, eligible_pairs, asof_revenue
SELECT
    account_id,
    t0,
    measure || '_' || event_type || '_' || days || 'd' AS feature,
    if(measure LIKE 'trend%', 'trend_', '') || event_type AS origin,
    family,
    value
FROM rolling_figures UNPIVOT INCLUDE NULLS (value FOR measure IN ("count", trend_count, "sum", trend_sum))
JOIN flow_types USING (event_type)
UNION ALL
SELECT account_id, t0, 'tenure_days', 'tenure_days', 'GENERAL', (epoch_us(t0) - epoch_us(started_at)) / 86400e6
FROM eligible_pairs
UNION ALL
SELECT account_id, t0, 'mrr', 'mrr', 'GENERAL', coalesce(revenue, 0) FROM asof_revenue
