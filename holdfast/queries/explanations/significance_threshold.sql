-- The upper quartile of all absolute contributions in the training set.
-- uses: training_contributions
SELECT model_version, count(*) AS cells, quantile_cont(abs(contribution), 0.75) AS threshold
FROM training_contributions
GROUP BY model_version
