-- Every billing and usage event, with what becomes of it.
-- uses: billing_events, usage_events, build_accounts
SELECT
    event.*,
    CASE
        WHEN event_ts IS NULL THEN 'bad_date'
        WHEN account.account_id IS NULL THEN 'unknown_account'
        WHEN event_ts < started_at THEN 'before_start'
        WHEN event_ts >= ended_at + INTERVAL 30 DAY THEN 'after_end'
        WHEN event_ts > ended_at THEN 'unconfirmed_end'
        ELSE 'kept'
    END AS outcome
FROM (SELECT * FROM billing_events UNION ALL SELECT * FROM usage_events) AS event
LEFT JOIN build_accounts AS account ON account.account_id = event.account_id
