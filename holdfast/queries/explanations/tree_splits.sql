-- The splits of the applied models, each with its own bit within its tree.
-- uses: applied_models
SELECT *, 1::BIGINT << (row_number() OVER (PARTITION BY model_version, tree_id ORDER BY node_id) - 1) AS split_bit
FROM model_nodes
SEMI JOIN applied_models USING (model_version)
WHERE NOT is_leaf
