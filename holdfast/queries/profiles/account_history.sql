-- Each account's events, numbered in time order.
-- uses: known_events
SELECT
    *,
    row_number() OVER (PARTITION BY account_id ORDER BY event_ts, event_type NULLS LAST, event_value DESC NULLS LAST)
        AS seq
FROM known_events
