-- Rescored farms with their probability of default under the stored forest.
WITH RECURSIVE walk AS (
    SELECT case_no, node.*
    FROM rescored_farms, forest_nodes AS node
    WHERE model_name = 'default_risk' AND node_no = 0
    UNION ALL
    SELECT case_no, child.*
    FROM walk
    JOIN rescored_farms USING (case_no)
    JOIN forest_nodes AS child ON child.model_name = walk.model_name AND child.tree_no = walk.tree_no
        AND child.node_no = if(coalesce(measures[walk.feature], score) <= walk.threshold, walk.left_no, walk.right_no)
)
SELECT *
FROM rescored_farms
JOIN (
    SELECT case_no, round(avg(count_1 / (count_0 + count_1)), 9) AS default_probability
    FROM walk
    WHERE left_no < 0
    GROUP BY case_no
) USING (case_no)
