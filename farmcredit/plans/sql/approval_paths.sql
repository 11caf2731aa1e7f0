-- Every node that a valid form passes in the approval forests, with the step that led to it.
WITH RECURSIVE walk AS (
    SELECT origin, form_id, node.*, NULL::VARCHAR AS step_feature, NULL::DOUBLE AS rate_before
    FROM checked_forms, forest_nodes AS node
    WHERE violations = '' AND node_no = 0 AND model_name != 'default_risk'
    UNION ALL
    SELECT origin, form_id, child.*, walk.feature, walk.count_1 / (walk.count_0 + walk.count_1)
    FROM walk
    JOIN checked_forms USING (origin, form_id)
    JOIN forest_nodes AS child ON child.model_name = walk.model_name AND child.tree_no = walk.tree_no
        AND child.node_no = if(features[walk.feature] <= walk.threshold, walk.left_no, walk.right_no)
)
SELECT origin, form_id, model_name, tree_no, left_no < 0 AS is_leaf, step_feature, rate_before,
    count_1 / (count_0 + count_1) AS rate
FROM walk
