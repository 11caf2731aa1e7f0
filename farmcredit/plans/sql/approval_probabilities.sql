-- Each valid form's probability of approval and tier under both approval forests.
SELECT origin, form_id, model_name, round(avg(rate), 9) AS p_approved,
    CASE WHEN p_approved > 0.9 THEN 'strong' WHEN p_approved > 0.5 THEN 'conditional' ELSE 'rejected' END AS tier
FROM approval_paths
WHERE is_leaf
GROUP BY origin, form_id, model_name
