-- The hit rate of each test week's 50 calls.
-- uses: tested_rankings
SELECT fold, scorer, t0::DATE - 6 AS period_start, count(*) AS calls, sum(y)::BIGINT AS hits, avg(y) AS week_precision
FROM (
    SELECT * FROM tested_rankings
    QUALIFY row_number() OVER (PARTITION BY fold, scorer, t0 ORDER BY score DESC, mrr DESC, account_id) <= 50
)
GROUP BY ALL
