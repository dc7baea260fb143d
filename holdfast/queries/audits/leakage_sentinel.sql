-- What changes in the audited pairs' features when the last 0 or 7 days are cut from the journal.
-- uses: audited_pairs, flow_types, feature_cells
WITH cuts AS (SELECT account_id, t0, unnest([0, 7]) AS cut_days FROM audited_pairs),
kept AS (
    SELECT cuts.*, event_type, event_value, (epoch_us(t0) - epoch_us(event_ts)) / 86400e6 AS age
    FROM cuts JOIN account_events USING (account_id)
    WHERE age > cut_days
), tallied AS (
    SELECT
        account_id, t0, cut_days, '_' || event_type || '_' || days || 'd' AS suffix,
        count(*) FILTER (age <= days) AS recent_count,
        count(*) FILTER (age > days AND age <= 2 * days) AS earlier_count,
        coalesce(sum(event_value) FILTER (age <= days), 0) AS recent_sum,
        coalesce(sum(event_value) FILTER (age > days AND age <= 2 * days), 0) AS earlier_sum
    FROM (SELECT cuts.*, event_type, unnest([7, 30, 90]) AS days FROM cuts, flow_types)
    LEFT JOIN kept USING (account_id, t0, cut_days, event_type)
    GROUP BY ALL
), rebuilt AS (
    SELECT
        account_id, t0, cut_days,
        unnest(['count', 'trend_count', 'sum', 'trend_sum']) || suffix AS feature,
        unnest([
            recent_count, (recent_count + 1) / (earlier_count + 1),
            recent_sum, (recent_sum + 1) / nullif(earlier_sum + 1, 0)
        ]) AS new_value
    FROM tallied
    UNION ALL
    SELECT
        account_id, t0, cut_days, 'mrr',
        coalesce(
            first(event_value ORDER BY age, event_value DESC)
                FILTER (event_type = 'monthly_revenue' AND event_value IS NOT NULL),
            0
        )
    FROM cuts LEFT JOIN kept USING (account_id, t0, cut_days)
    GROUP BY account_id, t0, cut_days
), compared AS (
    SELECT
        account_id, t0, cut_days,
        count(*) FILTER (
            abs(new_value - value) > 1e-6 * greatest(abs(value), 1) OR (new_value IS NULL) != (value IS NULL)
        ) AS changed
    FROM rebuilt JOIN feature_cells USING (account_id, t0, feature)
    GROUP BY ALL
)
SELECT
    t0, cut_days, count(*) AS pairs,
    count(*) FILTER (changed > 0) AS changed_pairs, sum(changed)::BIGINT AS changed_cells
FROM compared
GROUP BY ALL
