-- Per transaction month, how the recent billing extract relates to the history.
WITH tagged AS (
    SELECT transaction_date, 'history' AS kind FROM billing_history
    UNION ALL
    SELECT transaction_date, 'recent' FROM billing_recent
    UNION ALL
    SELECT transaction_date, 'copied' FROM billing_recent AS recent
    WHERE EXISTS (SELECT 1 FROM billing_history AS history WHERE history IS NOT DISTINCT FROM recent)
    UNION ALL
    SELECT transaction_date, 'new' FROM (SELECT * FROM billing_recent EXCEPT SELECT * FROM billing_history)
)
SELECT
    CASE WHEN transaction_date BETWEEN 10000000 AND 99999999
        THEN date_trunc('month', try_strptime(transaction_date::VARCHAR, '%Y%m%d'))::DATE
    END AS transaction_month,
    count(*) FILTER (kind = 'history') AS history_rows,
    count(*) FILTER (kind = 'recent') AS recent_rows,
    count(*) FILTER (kind = 'copied') AS copied_rows,
    count(*) FILTER (kind = 'new') AS new_transactions
FROM tagged
GROUP BY ALL
