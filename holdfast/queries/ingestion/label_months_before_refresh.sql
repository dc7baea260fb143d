-- The label months that the billing history alone covers.
SELECT month_start::DATE AS label_month
FROM generate_series(DATE '2015-02-01', DATE '2017-02-01', INTERVAL 1 MONTH) AS months(month_start)
