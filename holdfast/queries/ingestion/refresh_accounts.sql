-- What a full rebuild with the recent extract changes in the account table.
-- uses: accounts_before_refresh, build_accounts
SELECT
    later.*,
    earlier.ended_at AS previous_ended_at,
    CASE
        WHEN earlier.account_id IS NULL THEN 'inserted'
        WHEN earlier IS DISTINCT FROM later THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM build_accounts AS later
LEFT JOIN accounts_before_refresh AS earlier ON earlier.account_id = later.account_id
UNION ALL
SELECT *, ended_at, 'deleted' FROM accounts_before_refresh ANTI JOIN build_accounts USING (account_id)
