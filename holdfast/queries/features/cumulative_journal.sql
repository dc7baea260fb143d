-- Running counts and sums per account and flow type.
-- uses: flow_types
SELECT
    account_id,
    event_type,
    event_ts,
    (sum(count(*)) OVER so_far)::BIGINT AS running_count,
    sum(sum(coalesce(event_value, 0))) OVER so_far AS running_sum
FROM account_events
JOIN flow_types USING (event_type)
WHERE account_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY account_id, event_type, event_ts
WINDOW so_far AS (PARTITION BY account_id, event_type ORDER BY event_ts)
