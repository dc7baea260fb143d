-- Each account's 15 latest finance events.
-- uses: known_events, flow_types
SELECT
    *,
    (row_number() OVER (PARTITION BY account_id ORDER BY event_ts DESC, event_type, event_value DESC NULLS LAST))::INT
        AS recency
FROM known_events
WHERE event_type = 'monthly_revenue' OR event_type IN (SELECT event_type FROM flow_types WHERE family = 'FINANCE')
QUALIFY recency <= 15
