-- The distinct billing rows with a plausible expiry.
-- uses: billing_rows
SELECT DISTINCT * FROM billing_rows
WHERE membership_expire_date IS NULL OR membership_expire_date < 20180101
