-- The ranked call list of each scored date, without its batch id.
-- uses: model_margins, asof_revenue, significant_reasons
WITH shown AS (
    SELECT account_id, t0, list(label ORDER BY contribution DESC, origin) AS labels
    FROM significant_reasons
    WHERE actionable
    GROUP BY ALL
), ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY t0 ORDER BY score DESC, coalesce(revenue, 0) DESC, account_id) AS priority_rank,
        count(*) OVER (PARTITION BY t0) AS population
    FROM model_margins
    JOIN asof_revenue USING (account_id, t0)
    LEFT JOIN shown USING (account_id, t0)
)
SELECT
    t0::DATE AS scoring_date,
    account_id,
    priority_rank,
    ceil(10 * priority_rank / population)::BIGINT AS risk_decile,
    priority_rank <= 50 AS is_top_k,
    coalesce(revenue, 0) AS mrr,
    coalesce(labels[1], '') AS factor_1,
    coalesce(labels[2], '') AS factor_2,
    coalesce(labels[3], '') AS factor_3,
    score,
    model_version
FROM ranked
