-- Both business tables with their instants cut to whole seconds.
SELECT
    'accounts' AS table_name,
    * REPLACE (date_trunc('second', started_at) AS started_at, date_trunc('second', ended_at) AS ended_at)
FROM accounts
UNION ALL BY NAME
SELECT 'account_events' AS table_name, * REPLACE (date_trunc('second', event_ts) AS event_ts)
FROM account_events
