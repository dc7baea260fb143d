-- The events with an id that precede the scoring date.
SELECT * FROM account_events WHERE account_id IS NOT NULL AND event_ts < TIMESTAMPTZ '2026-03-30 00:00:00+00'
