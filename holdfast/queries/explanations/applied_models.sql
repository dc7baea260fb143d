-- The models to apply: the latest one of the business source.
SELECT * FROM model_registry WHERE source_label = 'business' ORDER BY created_at DESC, model_version DESC LIMIT 1
