-- Confusion counts, accuracy and F1 of both approval forests.
WITH counts AS (
    SELECT model_name, count(decision_id) AS cases,
        count(*) FILTER (p_approved > 0.5 AND approved = 1) AS true_pos,
        count(*) FILTER (p_approved > 0.5 AND approved = 0) AS false_pos,
        count(*) FILTER (p_approved <= 0.5 AND approved = 1) AS false_neg,
        count(*) FILTER (p_approved <= 0.5 AND approved = 0) AS true_neg
    FROM (VALUES ('approval'), ('approval_candidate')) AS models (model_name)
    LEFT JOIN scored_decisions USING (model_name)
    GROUP BY model_name
)
SELECT *, (true_pos + true_neg) / nullif(cases, 0) AS accuracy,
    if(cases > 0, 2 * true_pos / greatest(2 * true_pos + false_pos + false_neg, 1), NULL) AS f1,
    (f1 * (true_pos + false_neg)
        + 2 * true_neg / greatest(2 * true_neg + false_pos + false_neg, 1) * (true_neg + false_pos)
    ) / nullif(cases, 0) AS weighted_f1
FROM counts
