-- The eligible pairs whose outcome is known, with that outcome and their revenue.
-- uses: eligible_pairs, observation_calendar, asof_revenue
SELECT
    account_id,
    t0,
    coalesce(ended_at > t0 AND ended_at <= t0 + INTERVAL 30 DAY, false)::BIGINT AS y,
    coalesce(revenue, 0) AS mrr
FROM eligible_pairs
JOIN observation_calendar USING (t0)
JOIN asof_revenue USING (account_id, t0)
WHERE is_labelled
