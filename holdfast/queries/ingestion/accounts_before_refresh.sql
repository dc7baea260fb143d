-- The account table as built from the billing history alone.
-- uses: build_accounts
-- with billing_before_refresh as billing_rows
-- with label_months_before_refresh as label_months
SELECT * FROM build_accounts
