-- One line per account.
-- uses: known_events, contract_spans
SELECT
    account_id,
    started_at::DATE AS registered,
    (DATE '2026-03-30' - started_at::DATE)::INT AS tenure_days,
    max(event_ts::DATE) FILTER (event_type = 'login') AS last_login,
    (DATE '2026-03-30' - last_login)::INT AS days_since_login,
    count(DISTINCT event_ts::DATE) FILTER (event_type = 'login' AND event_ts::DATE >= DATE '2026-03-30' - 30)
        AS active_days,
    max(event_ts::DATE) FILTER (event_type = 'invoice_issued') AS last_invoice,
    first(event_value ORDER BY event_ts DESC, event_value DESC NULLS LAST) FILTER (event_type = 'invoice_issued')
        AS last_invoice_amount,
    count(*) FILTER (event_type = 'cancellation') AS cancellations,
    count(*) FILTER (event_type = 'auto_renew_off') AS auto_renew_offs
FROM contract_spans
LEFT JOIN known_events USING (account_id)
GROUP BY account_id, started_at
