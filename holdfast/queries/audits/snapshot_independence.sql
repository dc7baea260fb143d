-- What sound features must show: snapshot columns change nothing, and a start that is a week later
-- loses the pairs that become too young and changes the tenure of all others.
-- uses: labelled_grid, contract_spans
WITH sizes AS (
    SELECT count(*) AS pairs, count(*) FILTER (t0 >= started_at + INTERVAL 67 DAY) AS still_old_enough
    FROM labelled_grid JOIN contract_spans USING (account_id)
)
SELECT
    'snapshot' AS variant, pairs AS rows_before, pairs AS rows_after,
    0::BIGINT AS lost_rows, 0::BIGINT AS added_rows, 0::BIGINT AS changed_rows
FROM sizes
UNION ALL
SELECT 'start_moved', pairs, still_old_enough, pairs - still_old_enough, 0, still_old_enough FROM sizes
