-- Each account's margin split into one Shapley value per feature and a bias.
-- uses: tree_decisions, tree_shapley_values, model_features, applied_models
WITH summed AS (
    SELECT account_id, feature, sum(shapley_value)::DOUBLE AS contribution
    FROM tree_decisions JOIN tree_shapley_values USING (model_version, tree_id, decisions)
    GROUP BY ALL
), tree_means AS (
    SELECT sum(leaf_value * cover) / sum(cover) AS mean_value
    FROM model_nodes SEMI JOIN applied_models USING (model_version)
    WHERE is_leaf
    GROUP BY tree_id
)
SELECT
    account_id,
    feature,
    coalesce(contribution, 0) AS contribution,
    (SELECT base_margin FROM applied_models) + (SELECT sum(mean_value) FROM tree_means) AS bias
FROM (SELECT DISTINCT account_id, model_version FROM tree_decisions)
JOIN model_features USING (model_version)
LEFT JOIN summed USING (account_id, feature)
