-- Every action that lowers a farmer's probability of default, the largest drop first.
SELECT farmer_id,
    row_number() OVER (
        PARTITION BY farmer_id ORDER BY round(own.default_probability - tried.default_probability, 9) DESC, change_no
    )::INT AS action_rank,
    change_no AS action_id, score AS new_score, score - synthetic_agri_cibil AS score_gain, own.default_probability,
    tried.default_probability AS new_probability, round(own.default_probability - new_probability, 9) AS risk_drop
FROM rated_farms AS tried
JOIN farm_risks AS own USING (farmer_id)
WHERE change = 'action' AND risk_drop > 0
