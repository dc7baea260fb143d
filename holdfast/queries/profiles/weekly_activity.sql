-- Product events per account, calendar week and type.
-- uses: known_events, flow_types
SELECT
    account_id,
    date_trunc('week', event_ts)::DATE AS week_start,
    event_type,
    count(*) AS events,
    coalesce(sum(event_value), 0) AS total
FROM known_events
JOIN flow_types USING (event_type)
WHERE family = 'PRODUCT'
GROUP BY ALL
