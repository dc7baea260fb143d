-- The last month's rebuilt labels set against the provider's.
-- uses: churn_labels
WITH rebuilt AS (SELECT * FROM churn_labels WHERE label_month = DATE '2017-03-01'),
matched AS (
    SELECT rebuilt.is_churn AS ours, supplied_labels.is_churn = 1 AS theirs, renewal_gap
    FROM rebuilt JOIN supplied_labels ON account_id = msno
)
SELECT
    count(*) AS shared,
    (SELECT count(*) FROM rebuilt) - count(*) AS only_rebuilt,
    (SELECT count(*) FROM supplied_labels) - count(*) AS only_supplied,
    count(*) FILTER (ours = theirs) AS agreeing,
    count(*) FILTER (ours AND NOT theirs) AS rebuilt_churn_only,
    count(*) FILTER (theirs AND NOT ours) AS supplied_churn_only,
    avg((ours = theirs)::INT) AS agreement,
    median(renewal_gap::DOUBLE) FILTER (theirs AND NOT ours) AS disputed_median_gap
FROM matched
