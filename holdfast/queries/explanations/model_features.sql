-- Every feature of every saved model, with its origin.
SELECT
    model_version,
    feature,
    regexp_replace(split_part(feature, '=', 1), '^(trend_)?(?:count|sum)_([a-z_]+)_[0-9]+d$', '\1\2') AS origin
FROM (SELECT model_version, unnest(feature_names) AS feature FROM model_registry)
