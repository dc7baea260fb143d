-- The billing rows known before the recent extract arrives.
SELECT * FROM billing_history
