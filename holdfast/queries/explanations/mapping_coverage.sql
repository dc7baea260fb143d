-- Whether each origin of each saved model has a label.
-- uses: model_features, worded_origins
SELECT model_version, origin, count(*) AS features, label IS NOT NULL AS mapped, label, actionable IS TRUE AS actionable
FROM model_features
LEFT JOIN worded_origins USING (origin)
GROUP BY ALL
