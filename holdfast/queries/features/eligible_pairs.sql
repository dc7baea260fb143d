-- The accounts that can be observed on each Monday.
-- uses: contract_spans, observation_calendar
SELECT account_id, t0, started_at, ended_at
FROM contract_spans
JOIN (SELECT account_id, min(event_ts) AS first_event FROM account_events GROUP BY ALL) USING (account_id)
JOIN observation_calendar ON t0 > first_event
WHERE t0 >= started_at + INTERVAL 60 DAY AND (ended_at IS NULL OR ended_at + INTERVAL 30 DAY > t0)
