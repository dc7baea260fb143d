-- Each reason shown in the call list, with its action.
-- uses: call_list, significant_reasons
SELECT
    account_id,
    (row_number() OVER (PARTITION BY account_id ORDER BY contribution DESC, origin))::INT AS slot,
    priority_rank,
    origin,
    label AS factor,
    contribution,
    action AS suggested_action
FROM significant_reasons
JOIN call_list USING (account_id)
WHERE actionable
QUALIFY slot <= 3
