-- Every smaller amount and every higher score of each rejection, walked through the forest.
WITH RECURSIVE rejected AS (
    SELECT application_id, loan_amount, cibil_score, features FROM assessed_applications WHERE tier = 'rejected'
), changes AS (
    SELECT application_id, 'loan_amount' AS changed, unnest(range(100000, loan_amount, 100000)) AS tried FROM rejected
    UNION ALL
    SELECT application_id, 'cibil_score', unnest(range(cibil_score // 10 * 10 + 10, 901, 10)) FROM rejected
), trials AS (
    SELECT application_id, changed, list(tried) AS tried FROM changes GROUP BY ALL
), walk AS (
    SELECT application_id, changed, tried, node.*
    FROM trials, forest_nodes AS node
    WHERE model_name = 'approval' AND node_no = 0
    UNION ALL
    SELECT application_id, changed,
        list_filter(tried, lambda value:
            (if(walk.feature = changed, value, features[walk.feature]) <= walk.threshold) = goes_left
        ) AS arriving,
        child.*
    FROM (SELECT *, unnest([true, false]) AS goes_left FROM walk) AS walk
    JOIN rejected USING (application_id)
    JOIN forest_nodes AS child ON child.model_name = walk.model_name AND child.tree_no = walk.tree_no
        AND child.node_no = if(goes_left, walk.left_no, walk.right_no)
    WHERE len(arriving) > 0
), approved AS (
    SELECT application_id, changed, value
    FROM (SELECT *, unnest(tried) AS value FROM walk WHERE left_no < 0)
    GROUP BY ALL
    HAVING round(avg(count_1 / (count_0 + count_1)), 9) > 0.5
)
SELECT application_id, loan_amount, cibil_score,
    max(value) FILTER (changed = 'loan_amount') AS approvable_amount,
    (min(value) FILTER (changed = 'cibil_score'))::INT AS approvable_score
FROM rejected
LEFT JOIN approved USING (application_id)
GROUP BY ALL
