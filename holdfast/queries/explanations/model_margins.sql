-- Each applied model's margin and score per pair.
-- uses: tree_decisions, leaf_games, applied_models
SELECT account_id, t0, base_margin + fsum(leaf_value) AS margin, 1 / (1 + exp(-margin)) AS score, model_version
FROM tree_decisions
JOIN leaf_games USING (model_version, tree_id, decisions)
JOIN applied_models USING (model_version)
WHERE is_reached
GROUP BY account_id, t0, model_version, base_margin
