-- Offending account rows per invariant and id.
WITH judged AS (
    SELECT
        account_id,
        account_id IS NULL AS account_id_not_null,
        started_at IS NULL AS started_at_not_null,
        contract_type IS NULL AS contract_type_not_null,
        mrr IS NULL AS mrr_not_null,
        segment IS NULL AS segment_not_null,
        channel IS NULL AS channel_not_null,
        seats IS NULL AS seats_not_null,
        contract_type NOT IN ('monthly', 'annual', 'multi_year') AS contract_type_in_nomenclature,
        segment NOT IN ('micro', 'small', 'mid', 'enterprise') AS segment_in_nomenclature,
        channel NOT IN ('direct', 'partner', 'inbound', 'marketplace') AS channel_in_nomenclature,
        count(*) OVER (PARTITION BY account_id) > 1 AS account_id_unique,
        ended_at <= started_at AS ended_after_start,
        started_at > TIMESTAMPTZ '2026-04-01 00:00:00+00' AS started_at_not_in_future,
        ended_at > TIMESTAMPTZ '2026-04-01 00:00:00+00' AS ended_at_not_in_future,
        mrr < 0 AS mrr_non_negative
    FROM accounts
)
SELECT invariant, account_id, count(*) AS violations
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (account_id)) INTO NAME invariant VALUE broken)
WHERE broken
GROUP BY ALL
