-- The departures that followed each decile of the backfilled lists, where they are known by now.
-- uses: call_list_backfill
WITH judged AS (
    SELECT
        scoring_date,
        risk_decile,
        is_top_k,
        (scoring_date + 60)::TIMESTAMPTZ <= (SELECT max(event_ts) FROM account_events) AS resolved,
        coalesce(ended_at > scoring_date::TIMESTAMPTZ AND ended_at <= (scoring_date + 30)::TIMESTAMPTZ, false) AS leaves
    FROM call_list_backfill
    LEFT JOIN (SELECT account_id, max(ended_at) AS ended_at FROM accounts GROUP BY ALL) USING (account_id)
), counted AS (
    SELECT
        scoring_date,
        risk_decile,
        count(*) AS accounts,
        count(*) FILTER (is_top_k) AS calls,
        resolved,
        CASE WHEN resolved THEN count(*) FILTER (leaves) END AS departures,
        CASE WHEN resolved THEN count(*) FILTER (leaves AND is_top_k) END AS hits
    FROM judged
    GROUP BY scoring_date, risk_decile, resolved
)
SELECT
    *,
    departures / accounts AS departure_rate,
    sum(departures) OVER (PARTITION BY scoring_date ORDER BY risk_decile)
        / nullif(sum(departures) OVER (PARTITION BY scoring_date), 0) AS cumulative_recall
FROM counted
