-- Each member's transactions, numbered in the order that labels rely on.
-- uses: merge_transactions
SELECT *, row_number() OVER (
    PARTITION BY msno
    ORDER BY
        transaction_date,
        plan_list_price::VARCHAR || payment_plan_days::VARCHAR || payment_method_id::VARCHAR DESC NULLS LAST,
        is_cancel,
        CASE WHEN is_cancel = 0 THEN membership_expire_date END ASC NULLS LAST,
        CASE WHEN is_cancel = 1 THEN membership_expire_date END DESC NULLS LAST,
        plan_list_price NULLS LAST,
        payment_plan_days NULLS LAST,
        payment_method_id NULLS LAST,
        actual_amount_paid NULLS LAST,
        is_auto_renew NULLS LAST
) AS seq
FROM merge_transactions
