-- The size of the list, of its head, and the head's share without a reason.
-- uses: call_list
SELECT
    count(*) AS accounts,
    count(*) FILTER (is_top_k) AS head_rows,
    coalesce(avg((factor_1 = '')::INT) FILTER (is_top_k), 0) AS head_without_factor
FROM call_list
