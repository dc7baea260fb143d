-- The Mondays of the first quarter of 2026, at midnight.
SELECT unnest(generate_series(TIMESTAMPTZ '2026-01-05', TIMESTAMPTZ '2026-03-30', INTERVAL 7 DAY)) AS t0
