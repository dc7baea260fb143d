-- Per Monday of the consumer source, the pairs that lack earlier events because those followed their end.
-- uses: eligible_pairs, screened_events, flow_types
-- with build_accounts as accounts
-- with build_journal as account_events
WITH trimmed AS (
    SELECT * FROM screened_events SEMI JOIN flow_types USING (event_type)
    WHERE outcome IN ('unconfirmed_end', 'after_end')
), per_pair AS (
    SELECT pair.account_id, t0, count(event_ts) AS lacking
    FROM eligible_pairs AS pair
    LEFT JOIN trimmed ON trimmed.account_id = pair.account_id AND event_ts < t0
    GROUP BY ALL
)
SELECT
    t0,
    count(*) AS pairs,
    count(*) FILTER (lacking > 0) AS affected_pairs,
    sum(lacking)::BIGINT AS missing_events,
    affected_pairs / pairs AS affected_share
FROM per_pair
GROUP BY t0
