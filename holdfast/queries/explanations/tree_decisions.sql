-- Per pair and tree, the bits of all the splits at which the pair goes left.
-- uses: model_inputs, tree_splits
SELECT
    account_id, t0, model_version, tree_id,
    bit_or(if(coalesce(value < threshold, missing_left), split_bit, 0)) AS decisions
FROM model_inputs
JOIN tree_splits USING (feature)
GROUP BY ALL
