-- The numbers on each farmer's dashboard.
SELECT farmer_id, synthetic_agri_cibil, default_probability, action_id AS best_action_id,
    coalesce(score_gain, 0) AS score_gain
FROM farm_risks
LEFT JOIN (SELECT * FROM rank_farm_actions WHERE action_rank = 1) USING (farmer_id)
