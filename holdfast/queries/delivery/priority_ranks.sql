-- The last Monday's accounts ranked by revenue in force.
-- uses: asof_revenue, observation_calendar
SELECT
    *,
    ceil(10 * priority_rank / count(*) OVER ())::BIGINT AS risk_decile,
    priority_rank <= 50 AS is_top_k
FROM (
    SELECT account_id, coalesce(revenue, 0) AS mrr, row_number() OVER (ORDER BY mrr DESC, account_id) AS priority_rank
    FROM asof_revenue
    WHERE t0 = (SELECT max(t0) FROM observation_calendar)
)
