-- Each farmer's three best actions among those that gain.
SELECT farmer_id, row_number() OVER (PARTITION BY farmer_id ORDER BY score DESC, change_no)::INT AS action_rank,
    change_no AS action_id, score AS new_score, score - synthetic_agri_cibil AS score_gain
FROM rescored_farms
JOIN gold_farms USING (farmer_id)
WHERE change = 'action' AND score_gain > 0
QUALIFY action_rank <= 3
