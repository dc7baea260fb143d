-- The contributions that lie above both 0 and their model's threshold.
-- uses: origin_contributions, worded_origins
SELECT account_id, t0, contribution, worded_origins.*
FROM origin_contributions
JOIN model_registry USING (model_version)
JOIN worded_origins USING (origin)
WHERE contribution > greatest(significance_threshold, 0)
