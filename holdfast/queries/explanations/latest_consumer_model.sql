-- The latest model of the consumer source.
SELECT * FROM model_registry WHERE source_label = 'consumer' ORDER BY created_at DESC, model_version DESC LIMIT 1
