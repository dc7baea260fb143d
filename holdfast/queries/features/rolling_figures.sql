-- Counts, sums and trends per eligible pair, flow type and window, by plain filtering.
-- uses: eligible_pairs, flow_types
WITH aged AS (
    SELECT
        pair.account_id,
        t0,
        event_type,
        (epoch_us(t0) - epoch_us(event_ts)) / 86400e6 AS age,
        event_value::DECIMAL(38, 15) AS amount
    FROM eligible_pairs AS pair
    JOIN account_events AS event ON event.account_id = pair.account_id AND event_ts < t0
), windows AS (SELECT unnest([7, 30, 90]) AS days),
tallied AS (
    SELECT
        account_id,
        t0,
        event_type,
        days,
        count(*) FILTER (age <= days) AS recent_count,
        count(*) FILTER (age > days) AS earlier_count,
        sum(amount) FILTER (age <= days) AS recent_sum,
        sum(amount) FILTER (age > days) AS earlier_sum
    FROM aged JOIN windows ON age <= 2 * days
    GROUP BY ALL
)
SELECT
    account_id,
    t0,
    event_type,
    days,
    coalesce(recent_count, 0) AS "count",
    (coalesce(recent_count, 0) + 1) / (coalesce(earlier_count, 0) + 1) AS trend_count,
    coalesce(recent_sum, 0)::DOUBLE AS "sum",
    (coalesce(recent_sum, 0) + 1)::DOUBLE / nullif(coalesce(earlier_sum, 0) + 1, 0)::DOUBLE AS trend_sum
FROM (SELECT account_id, t0, event_type, days FROM eligible_pairs, flow_types, windows)
LEFT JOIN tallied USING (account_id, t0, event_type, days)
