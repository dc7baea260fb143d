-- The three events of every usage row.
WITH used AS (
    SELECT
        *,
        CASE WHEN usage_date BETWEEN 10000000 AND 99999999
            THEN try_strptime(usage_date::VARCHAR, '%Y%m%d')::TIMESTAMPTZ
        END AS event_ts,
        list_sum([num_25, num_50, num_75, num_985, num_100]) AS plays
    FROM (SELECT * FROM usage_history UNION ALL BY NAME SELECT * FROM usage_recent)
)
SELECT msno AS account_id, event_ts, 'login' AS event_type, num_unq::DOUBLE AS event_value FROM used
UNION ALL
SELECT msno, event_ts, 'usage_minutes', total_secs / 60 FROM used
UNION ALL
SELECT msno, event_ts, 'completion_rate', CASE WHEN plays > 0 THEN num_100 / plays END FROM used
