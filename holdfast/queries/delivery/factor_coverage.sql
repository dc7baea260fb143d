-- How many accounts get zero to three reasons, overall and among the calls.
-- uses: call_list
WITH scoped AS (
    SELECT
        unnest(if(is_top_k, ['all', 'top_k'], ['all'])) AS scope,
        factor_1,
        (factor_1 != '')::INT + (factor_2 != '')::INT + (factor_3 != '')::INT AS factors
    FROM call_list
), commonest AS (
    SELECT scope, factor_1 AS commonest_factor, count(*) AS frequency
    FROM scoped
    WHERE factor_1 != ''
    GROUP BY scope, factor_1
    QUALIFY row_number() OVER (PARTITION BY scope ORDER BY frequency DESC, factor_1) = 1
), counted AS (
    SELECT scope, factors, count(factor_1) AS accounts
    FROM (SELECT scope, unnest([0, 1, 2, 3]) AS factors FROM unnest(['all', 'top_k']) AS scopes(scope))
    LEFT JOIN scoped USING (scope, factors)
    GROUP BY ALL
)
SELECT
    counted.*,
    accounts / nullif(sum(accounts) OVER (PARTITION BY scope), 0) AS share,
    commonest_factor,
    coalesce(frequency, 0) AS commonest_accounts
FROM counted
LEFT JOIN commonest USING (scope)
