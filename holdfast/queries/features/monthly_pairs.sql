-- Every account on the first of every month, eligible or not.
-- uses: contract_spans
SELECT
    account_id,
    unnest(generate_series(TIMESTAMPTZ '2024-04-01', TIMESTAMPTZ '2026-03-01', INTERVAL 1 MONTH)) AS t0
FROM contract_spans
