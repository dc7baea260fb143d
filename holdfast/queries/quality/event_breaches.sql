-- One row per event and invariant that it breaks.
-- uses: contract_spans, flow_types
WITH judged AS (
    SELECT
        event.account_id,
        event_ts,
        event.account_id IS NULL AS account_id_not_null,
        event_ts IS NULL AS event_ts_not_null,
        event_type IS NULL AS event_type_not_null,
        event_type != 'monthly_revenue'
            AND event_type NOT IN (SELECT event_type FROM flow_types) AS event_type_in_nomenclature,
        event.account_id IS NOT NULL AND account.account_id IS NULL AS account_exists,
        event_ts < started_at AS event_after_start,
        event_ts > ended_at AS event_before_end
    FROM account_events AS event
    LEFT JOIN contract_spans AS account ON account.account_id = event.account_id
)
SELECT invariant, account_id, event_ts
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (account_id, event_ts)) INTO NAME invariant VALUE broken)
WHERE broken
