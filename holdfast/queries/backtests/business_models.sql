-- Every saved model of the business source.
SELECT * FROM model_registry WHERE source_label = 'business'
