-- Offending events per invariant and id.
-- uses: event_breaches
SELECT invariant, account_id, count(*) AS violations FROM event_breaches GROUP BY ALL
