-- Training labels that are still open at each test start, under three embargoes.
-- uses: temporal_folds, labelled_grid, contract_spans
WITH trials AS (
    SELECT *, test_start - to_days(embargo_days) AS train_before
    FROM (SELECT fold, test_start, unnest([0, 30, 60]) AS embargo_days FROM temporal_folds)
)
SELECT
    fold,
    embargo_days,
    count(*) AS train_rows,
    count(*) FILTER (t0 + INTERVAL 60 DAY >= test_start) AS overlapping_rows,
    count(*) FILTER (y = 1 AND ended_at + INTERVAL 30 DAY >= test_start) AS late_positives
FROM labelled_grid
JOIN contract_spans USING (account_id)
JOIN trials ON t0 < train_before
GROUP BY ALL
