-- Each label month with the period it looks back on, and how its memberships were judged.
-- uses: label_months, renewal_gaps
SELECT
    label_month,
    (label_month - INTERVAL 1 MONTH)::DATE AS history_start,
    label_month - 1 AS cutoff,
    count(account_id) AS candidates,
    count(*) FILTER (is_churn) AS churned,
    count(*) FILTER (is_censored) AS censored,
    churned / nullif(candidates, 0) AS churn_rate
FROM label_months
LEFT JOIN renewal_gaps USING (label_month)
GROUP BY label_month
