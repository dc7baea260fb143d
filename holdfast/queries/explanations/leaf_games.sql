-- Per leaf and set of decisions, whether each path feature is followed and its share of the cover.
-- uses: tree_splits, tree_decisions
WITH RECURSIVE edges AS (
    SELECT
        split.model_version, split.tree_id, split.node_id AS parent_id, child.node_id AS child_id,
        child.is_leaf, child.leaf_value, split.feature, split_bit,
        child.node_id = split.left_id AS goes_left, child.cover / split.cover AS share
    FROM tree_splits AS split
    JOIN model_nodes AS child USING (model_version, tree_id)
    WHERE child.node_id IN (split.left_id, split.right_id)
), steps AS (
    SELECT model_version, tree_id, child_id AS leaf_id, leaf_value, parent_id, feature, split_bit, goes_left, share
    FROM edges
    WHERE is_leaf
    UNION ALL
    SELECT
        up.model_version, up.tree_id, leaf_id, steps.leaf_value,
        up.parent_id, up.feature, up.split_bit, up.goes_left, up.share
    FROM steps
    JOIN edges AS up
        ON up.model_version = steps.model_version AND up.tree_id = steps.tree_id AND up.child_id = steps.parent_id
), players AS (
    SELECT
        model_version, tree_id, decisions, leaf_id, leaf_value, feature,
        bool_and((decisions & split_bit > 0) = goes_left) AS followed, product(share) AS share
    FROM (SELECT DISTINCT model_version, tree_id, decisions FROM tree_decisions)
    JOIN steps USING (model_version, tree_id)
    GROUP BY ALL
)
SELECT
    model_version, tree_id, decisions, leaf_id, leaf_value,
    bool_and(followed) AS is_reached,
    list({feature: feature, followed: followed, share: share} ORDER BY feature) AS players
FROM players
GROUP BY ALL
