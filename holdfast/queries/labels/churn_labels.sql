-- One verdict per member and month in which their membership expired.
-- uses: renewal_gaps
SELECT account_id, label_month, expiry, renewal_gap, is_churn FROM renewal_gaps
