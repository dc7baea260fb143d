-- Each pair's Shapley values summed per origin, zeros included.
-- uses: tree_decisions, tree_shapley_values, model_features
WITH per_origin AS (
    SELECT model_version, tree_id, decisions, origin, sum(shapley_value) AS shapley_value
    FROM tree_shapley_values JOIN model_features USING (model_version, feature)
    GROUP BY ALL
), summed AS (
    SELECT account_id, t0, origin, sum(shapley_value)::DOUBLE AS contribution
    FROM tree_decisions JOIN per_origin USING (model_version, tree_id, decisions)
    GROUP BY ALL
)
SELECT model_version, account_id, t0, origin, coalesce(contribution, 0) AS contribution
FROM (SELECT DISTINCT account_id, t0, model_version FROM tree_decisions)
JOIN (SELECT DISTINCT model_version, origin FROM model_features) USING (model_version)
LEFT JOIN summed USING (account_id, t0, origin)
