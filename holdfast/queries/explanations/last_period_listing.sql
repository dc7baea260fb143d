-- The top 50 of the last labelled Monday, with reasons drawn from all origins.
-- uses: model_margins, labelled_grid, significant_reasons
-- with last_period_cells as model_inputs
WITH shown AS (
    SELECT account_id, list(label ORDER BY contribution DESC, origin) AS labels FROM significant_reasons GROUP BY ALL
)
SELECT
    row_number() OVER (ORDER BY score DESC, mrr DESC, account_id) AS priority_rank,
    t0, account_id, mrr, y, score,
    coalesce(labels[1], '') AS factor_1, coalesce(labels[2], '') AS factor_2, coalesce(labels[3], '') AS factor_3
FROM model_margins
JOIN labelled_grid USING (account_id, t0)
LEFT JOIN shown USING (account_id)
QUALIFY priority_rank <= 50
