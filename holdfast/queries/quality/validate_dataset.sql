-- The breaches of both tables per invariant, without their free-text message.
-- uses: check_accounts, check_events
SELECT
    table_name,
    invariant,
    sum(violations)::BIGINT AS violations,
    coalesce((list(account_id ORDER BY account_id) FILTER (account_id IS NOT NULL))[:5], []) AS sample_ids
FROM (
    SELECT 'accounts' AS table_name, * FROM check_accounts
    UNION ALL
    SELECT 'account_events', * FROM check_events
)
GROUP BY ALL
