-- The whole grid as one fold, scored by revenue in force and by revenue at extraction.
-- uses: labelled_grid, contract_spans
SELECT
    0 AS fold, unnest(['revenue', 'snapshot_revenue']) AS scorer, labelled_grid.*, unnest([mrr, snapshot_mrr]) AS score
FROM labelled_grid
JOIN contract_spans USING (account_id)
