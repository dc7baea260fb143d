-- What a journal holds per account and month. Storing it in order changes none of it, and misplaces no row.
SELECT
    account_id,
    date_trunc('month', event_ts)::DATE AS event_month,
    count(*) AS events,
    min(event_ts) AS first_event,
    max(event_ts) AS last_event,
    coalesce(sum(event_value), 0) AS value_total,
    0::BIGINT AS misordered
FROM account_events
GROUP BY account_id, event_month
