-- One row per account id, with its earliest start, latest end and largest recorded revenue.
SELECT account_id, min(started_at) AS started_at, max(ended_at) AS ended_at, coalesce(max(mrr), 0) AS snapshot_mrr
FROM accounts
WHERE account_id IS NOT NULL
GROUP BY account_id
