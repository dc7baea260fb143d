-- How often the revenue recorded at extraction differs from the revenue in force.
-- uses: labelled_grid, asof_revenue, contract_spans
WITH scoped AS (
    SELECT
        unnest(['all', if(y = 1, 'lost', 'kept')]) AS scope,
        mrr != snapshot_mrr AS differs,
        revenue IS NULL AS is_unknown
    FROM labelled_grid
    JOIN asof_revenue USING (account_id, t0)
    JOIN contract_spans USING (account_id)
)
SELECT
    scope,
    count(differs) AS pairs,
    count(*) FILTER (differs) AS differing,
    avg(differs::INT) AS differing_share,
    count(*) FILTER (is_unknown) AS unknown_pairs,
    avg(is_unknown::INT) AS unknown_share
FROM unnest(['all', 'kept', 'lost']) AS scopes(scope)
LEFT JOIN scoped USING (scope)
GROUP BY scope
