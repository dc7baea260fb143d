-- Each source's latest model and its size.
SELECT
    source_label,
    model_version,
    created_at,
    significance_threshold,
    params.max_depth,
    len(feature_names) AS features,
    (SELECT count(DISTINCT tree_id) FROM model_nodes WHERE model_version = model.model_version) AS trees,
    (SELECT count(*) FROM model_nodes WHERE model_version = model.model_version AND is_leaf) AS leaves,
    count(*) OVER (PARTITION BY source_label) AS versions,
    source_label = 'business' AND NOT is_synthetic AS accepted
FROM model_registry AS model
QUALIFY row_number() OVER (PARTITION BY source_label ORDER BY created_at DESC, model_version DESC) = 1
