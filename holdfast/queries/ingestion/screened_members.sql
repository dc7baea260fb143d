-- Every member as a would-be account, with what becomes of it.
-- uses: latest_plan, termination_dates
SELECT
    msno AS account_id,
    CASE WHEN registration_init_time BETWEEN 10000000 AND 99999999
        THEN try_strptime(registration_init_time::VARCHAR, '%Y%m%d')::TIMESTAMPTZ
    END AS started_at,
    ended_at,
    contract_type,
    mrr,
    ['micro', 'small', 'mid', 'enterprise'][(coalesce(city, 0) % 4 + 4) % 4 + 1] AS segment,
    ['direct', 'partner', 'inbound', 'marketplace'][(coalesce(registered_via, 0) % 4 + 4) % 4 + 1] AS channel,
    CASE
        WHEN latest_plan.account_id IS NULL THEN 'not_billed'
        WHEN started_at IS NULL THEN 'bad_start'
        WHEN ended_at <= started_at THEN 'ends_before_start'
        ELSE 'kept'
    END AS outcome
FROM members
LEFT JOIN latest_plan ON latest_plan.account_id = msno
LEFT JOIN termination_dates ON termination_dates.account_id = msno
