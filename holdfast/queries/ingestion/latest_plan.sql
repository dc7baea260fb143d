-- Each billed id's last plan length and price, with the revenue and contract type they imply.
-- uses: order_transactions
SELECT
    *,
    greatest(
        round_even(coalesce(list_price, 0)::DOUBLE / greatest(coalesce(plan_days, 30), 1) * 30 * 100, 0) / 100, 0
    ) AS mrr,
    CASE WHEN plan_days > 180 THEN 'annual' WHEN plan_days > 45 THEN 'multi_year' ELSE 'monthly' END AS contract_type
FROM (
    SELECT
        msno AS account_id,
        last(payment_plan_days ORDER BY seq) FILTER (payment_plan_days IS NOT NULL) AS plan_days,
        last(plan_list_price ORDER BY seq) FILTER (plan_list_price IS NOT NULL) AS list_price
    FROM order_transactions
    GROUP BY msno
)
