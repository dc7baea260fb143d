-- The two to five events of every transaction.
-- uses: dated_transactions
WITH billed AS (SELECT *, day::TIMESTAMPTZ AS event_ts FROM dated_transactions)
SELECT account_id, event_ts, 'invoice_issued' AS event_type, plan_list_price::DOUBLE AS event_value FROM billed
UNION ALL
SELECT account_id, event_ts, 'monthly_revenue', greatest(
    round_even(coalesce(plan_list_price, 0)::DOUBLE / greatest(coalesce(payment_plan_days, 30), 1) * 30 * 100, 0) / 100,
    0
) FROM billed
UNION ALL
SELECT account_id, event_ts, 'payment_shortfall', plan_list_price - actual_amount_paid FROM billed
WHERE plan_list_price > actual_amount_paid
UNION ALL
SELECT account_id, event_ts, 'cancellation', 1 FROM billed WHERE is_cancel = 1
UNION ALL
SELECT account_id, event_ts, 'auto_renew_off', 1 FROM billed WHERE is_auto_renew = 0
