-- The 50 highest-paying accounts of each week.
-- uses: labelled_grid
SELECT
    t0::DATE - 6 AS period_start,
    row_number() OVER (PARTITION BY t0 ORDER BY mrr DESC, account_id) AS priority_rank,
    account_id, t0, mrr, y
FROM labelled_grid
QUALIFY priority_rank <= 50
