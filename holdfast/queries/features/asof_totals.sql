-- Each eligible pair's lifetime totals as they stood 30 days earlier.
-- uses: eligible_pairs
SELECT
    pair.account_id,
    t0,
    count(*) FILTER (event_type = 'auto_renew_off') AS count_auto_renew_off,
    coalesce(sum(event_value) FILTER (event_type = 'auto_renew_off'), 0) AS sum_auto_renew_off,
    count(*) FILTER (event_type = 'cancellation') AS count_cancellation,
    coalesce(sum(event_value) FILTER (event_type = 'cancellation'), 0) AS sum_cancellation,
    count(*) FILTER (event_type = 'completion_rate') AS count_completion_rate,
    coalesce(sum(event_value) FILTER (event_type = 'completion_rate'), 0) AS sum_completion_rate,
    count(*) FILTER (event_type = 'feature_disabled') AS count_feature_disabled,
    coalesce(sum(event_value) FILTER (event_type = 'feature_disabled'), 0) AS sum_feature_disabled,
    count(*) FILTER (event_type = 'invoice_issued') AS count_invoice_issued,
    coalesce(sum(event_value) FILTER (event_type = 'invoice_issued'), 0) AS sum_invoice_issued,
    count(*) FILTER (event_type = 'invoice_paid') AS count_invoice_paid,
    coalesce(sum(event_value) FILTER (event_type = 'invoice_paid'), 0) AS sum_invoice_paid,
    count(*) FILTER (event_type = 'login') AS count_login,
    coalesce(sum(event_value) FILTER (event_type = 'login'), 0) AS sum_login,
    count(*) FILTER (event_type = 'payment_shortfall') AS count_payment_shortfall,
    coalesce(sum(event_value) FILTER (event_type = 'payment_shortfall'), 0) AS sum_payment_shortfall,
    count(*) FILTER (event_type = 'sales_contact') AS count_sales_contact,
    coalesce(sum(event_value) FILTER (event_type = 'sales_contact'), 0) AS sum_sales_contact,
    count(*) FILTER (event_type = 'ticket_opened') AS count_ticket_opened,
    coalesce(sum(event_value) FILTER (event_type = 'ticket_opened'), 0) AS sum_ticket_opened,
    count(*) FILTER (event_type = 'ticket_resolved') AS count_ticket_resolved,
    coalesce(sum(event_value) FILTER (event_type = 'ticket_resolved'), 0) AS sum_ticket_resolved,
    count(*) FILTER (event_type = 'usage_minutes') AS count_usage_minutes,
    coalesce(sum(event_value) FILTER (event_type = 'usage_minutes'), 0) AS sum_usage_minutes
FROM (SELECT *, t0 - INTERVAL 30 DAY AS bound FROM eligible_pairs) AS pair
LEFT JOIN account_events AS event ON event.account_id = pair.account_id AND event_ts < bound
GROUP BY ALL
