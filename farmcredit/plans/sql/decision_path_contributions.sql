-- The five features whose splits moved each valid application's probability most.
WITH steps AS (
    SELECT form_id AS application_id, tree_no, step_feature AS feature, rate - rate_before AS credit
    FROM approval_paths
    WHERE origin = 'application' AND model_name = 'approval'
), contributions AS (
    SELECT application_id, feature, feature_no, round(coalesce(sum(credit), 0) / trees, 9) AS contribution
    FROM (SELECT application_id, count(DISTINCT tree_no) AS trees FROM steps GROUP BY ALL)
    JOIN model_features ON model_name = 'approval'
    LEFT JOIN steps USING (application_id, feature)
    GROUP BY application_id, feature, feature_no, trees
)
SELECT application_id,
    row_number() OVER (PARTITION BY application_id ORDER BY abs(contribution) DESC, feature_no)::INT
        AS contribution_rank,
    feature, contribution
FROM contributions
QUALIFY contribution_rank <= 5
