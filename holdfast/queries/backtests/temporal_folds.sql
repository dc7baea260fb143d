-- Five blocks of dates; each but the first is tested, if anything precedes its embargo.
-- uses: labelled_grid
WITH blocks AS (
    SELECT block, min(t0) AS test_start, max(t0) AS test_end, min(t0) - INTERVAL 60 DAY AS train_before
    FROM (SELECT t0, ntile(5) OVER (ORDER BY t0) AS block FROM (SELECT DISTINCT t0 FROM labelled_grid))
    GROUP BY block
)
SELECT
    (row_number() OVER (ORDER BY test_start) - 1)::INT AS fold,
    max(t0) FILTER (t0 < train_before) AS train_end,
    test_start,
    test_end,
    count(*) FILTER (t0 < train_before) AS train_rows,
    count(*) FILTER (t0 < train_before AND y = 1) AS train_positives,
    count(*) FILTER (t0 >= test_start) AS test_rows,
    count(*) FILTER (t0 >= test_start AND y = 1) AS test_positives
FROM blocks
JOIN labelled_grid ON t0 <= test_end
WHERE block > 1
GROUP BY test_start, test_end
HAVING train_rows > 0
