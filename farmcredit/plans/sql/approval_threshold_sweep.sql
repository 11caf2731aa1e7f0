-- Every past decision held against every cut-off.
WITH tried AS (
    SELECT threshold_percent::INT AS threshold_percent, approved, loan_amount,
        p_approved > threshold_percent / 100 AS passes
    FROM range(5, 100, 5) AS cut_offs (threshold_percent)
    LEFT JOIN scored_decisions ON model_name = 'approval'
)
SELECT threshold_percent, count(*) FILTER (passes) AS passed,
    coalesce(sum(loan_amount) FILTER (passes), 0)::BIGINT AS passed_amount,
    count(*) FILTER (passes AND approved = 1) AS true_pos,
    avg(approved) FILTER (passes) AS precision_share,
    avg(passes::INT) FILTER (approved = 1) AS recall_share,
    avg((passes::INT = approved)::INT) AS accuracy
FROM tried
GROUP BY threshold_percent
