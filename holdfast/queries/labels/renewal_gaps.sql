-- Each expiring membership with its renewal and the cancellations that came before that.
-- uses: expiry_in_force, dated_transactions
WITH renewals AS (
    SELECT due.account_id, label_month, cutoff, expiry, min(seq) AS renewal_seq, arg_min(day, seq) AS renewed_on
    FROM expiry_in_force AS due
    LEFT JOIN dated_transactions AS later ON later.account_id = due.account_id AND day > cutoff AND is_cancel = 0
    WHERE is_candidate
    GROUP BY ALL
), adjusted AS (
    SELECT due.account_id, label_month, expiry, least(expiry, min(expires_on)) AS adjusted_expiry, renewed_on
    FROM renewals AS due
    LEFT JOIN dated_transactions AS later
        ON later.account_id = due.account_id AND day > cutoff AND is_cancel = 1
        AND seq < coalesce(renewal_seq, 'infinity'::DOUBLE)
    GROUP BY due.account_id, label_month, expiry, renewed_on
)
SELECT
    *,
    (renewed_on - adjusted_expiry)::INT AS renewal_gap,
    renewed_on IS NULL OR renewed_on - adjusted_expiry >= 30 AS is_churn,
    renewed_on IS NULL AND adjusted_expiry + 30 > DATE '2017-04-01' AS is_censored
FROM adjusted
