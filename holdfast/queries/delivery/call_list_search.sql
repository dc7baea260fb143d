-- The matches of the four saved searches.
-- uses: call_list
SELECT * FROM (
    SELECT
        unnest([
            if(is_top_k, 'head', NULL),
            if(risk_decile IN (1, 2, 3) AND contains(account_id, '7'), 'risky', NULL),
            if(contains(account_id, 'e'), 'lower', NULL),
            if(contains(account_id, '.'), 'literal', NULL)
        ]) AS search_name,
        account_id, priority_rank, risk_decile, mrr, factor_1, factor_2, factor_3
    FROM call_list
)
WHERE search_name IS NOT NULL
