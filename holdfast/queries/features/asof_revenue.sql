-- The revenue in force strictly before each eligible pair.
-- uses: eligible_pairs
WITH readings AS (
    SELECT account_id, event_ts AS known_since, max(event_value) AS revenue
    FROM account_events
    WHERE event_type = 'monthly_revenue' AND event_value IS NOT NULL
    GROUP BY ALL
)
SELECT pair.account_id, t0, revenue, known_since
FROM eligible_pairs AS pair
ASOF LEFT JOIN readings ON readings.account_id = pair.account_id AND t0 > known_since
