-- The expiry of each account's first churn month.
-- uses: churn_labels
SELECT account_id, label_month, expiry::TIMESTAMPTZ AS ended_at
FROM churn_labels
WHERE is_churn
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY label_month) = 1
