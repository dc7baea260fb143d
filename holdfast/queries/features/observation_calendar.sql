-- The Mondays on which accounts are observed, and whether their outcomes are known.
SELECT t0, t0 + INTERVAL 60 DAY <= last_event AS is_labelled
FROM (
    SELECT
        unnest(generate_series(min(event_ts) + INTERVAL 90 DAY, max(event_ts), INTERVAL 1 DAY)) AS t0,
        max(event_ts) AS last_event
    FROM account_events
)
WHERE isodow(t0) = 1
