-- The expiry left by each member's last transaction of the month before a label month.
-- uses: dated_transactions, label_months
SELECT
    account_id,
    label_month,
    label_month - 1 AS cutoff,
    arg_max(expires_on, seq) AS expiry,
    date_trunc('month', expiry) = label_month AS is_candidate
FROM dated_transactions
JOIN label_months ON day >= label_month - INTERVAL 1 MONTH AND day < label_month
WHERE expires_on IS NOT NULL
GROUP BY account_id, label_month
