-- How many rows of each preparation stage meet each outcome.
-- uses: billing_rows, merge_transactions, screened_members, screened_events
WITH sizes AS (
    SELECT
        (SELECT count(*) FROM billing_rows) AS delivered,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM billing_rows)) AS different,
        (SELECT count(*) FROM merge_transactions) AS merged
)
SELECT
    'billing' AS stage,
    unnest(['repeat', 'absurd_expiry', 'kept']) AS outcome,
    unnest([delivered - different, different - merged, merged]) AS row_count
FROM sizes
UNION ALL
SELECT 'members', name, count(outcome)
FROM unnest(['not_billed', 'bad_start', 'ends_before_start', 'kept']) AS outcomes(name)
LEFT JOIN screened_members ON outcome = name
GROUP BY name
UNION ALL
SELECT 'events', name, count(outcome)
FROM unnest(['bad_date', 'unknown_account', 'before_start', 'unconfirmed_end', 'after_end', 'kept']) AS outcomes(name)
LEFT JOIN screened_events ON outcome = name
GROUP BY name
