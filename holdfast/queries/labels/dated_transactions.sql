-- Ordered transactions with their dates parsed; what is no calendar date is null.
-- uses: order_transactions
SELECT
    * RENAME (msno AS account_id),
    CASE WHEN transaction_date BETWEEN 10000000 AND 99999999
        THEN try_strptime(transaction_date::VARCHAR, '%Y%m%d')::DATE
    END AS day,
    CASE WHEN membership_expire_date BETWEEN 10000000 AND 99999999
        THEN try_strptime(membership_expire_date::VARCHAR, '%Y%m%d')::DATE
    END AS expires_on
FROM order_transactions
