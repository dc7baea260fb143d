-- Every account's contributions in order, with what became of each.
-- uses: contributions_by_origin, call_list
SELECT
    account_id,
    origin,
    priority_rank,
    label,
    contribution,
    (row_number() OVER (PARTITION BY account_id ORDER BY round(contribution, 12) DESC, origin))::INT AS strength_rank,
    CASE
        WHEN label IN (factor_1, factor_2, factor_3) THEN 'shown'
        WHEN actionable THEN 'not_shown'
        ELSE 'structural'
    END AS status
FROM contributions_by_origin
JOIN call_list USING (account_id)
