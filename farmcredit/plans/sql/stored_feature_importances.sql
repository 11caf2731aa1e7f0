-- Each feature's mean share of the drop in Gini impurity in a forest's trees.
WITH nodes AS (
    SELECT *, 2 * count_0::DOUBLE * count_1 / (count_0 + count_1) AS impurity FROM forest_nodes
), gains AS (
    SELECT parent.model_name, parent.tree_no, parent.feature, parent.impurity - sum(child.impurity) AS gain
    FROM nodes AS parent
    JOIN nodes AS child USING (model_name, tree_no)
    WHERE child.node_no IN (parent.left_no, parent.right_no)
    GROUP BY parent.model_name, parent.tree_no, parent.node_no, parent.feature, parent.impurity
), trees AS (
    SELECT model_name, tree_no, sum(gain) AS tree_gain FROM gains GROUP BY ALL HAVING sum(gain) > 1e-12
), shares AS (
    SELECT model_name, tree_no, feature, feature_no, coalesce(sum(gain / tree_gain), 0) AS share
    FROM trees
    JOIN model_features USING (model_name)
    LEFT JOIN gains USING (model_name, tree_no, feature)
    GROUP BY ALL
)
SELECT model_name, feature, feature_no, avg(share) AS importance,
    row_number() OVER (PARTITION BY model_name ORDER BY round(importance, 12) DESC, feature_no)::INT AS importance_rank
FROM shares
GROUP BY model_name, feature, feature_no
