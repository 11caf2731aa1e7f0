-- Each score now and as it was from the reports received before 2025.
SELECT farmer_id, earlier.synthetic_agri_cibil AS old_score, latest.synthetic_agri_cibil AS new_score,
    new_score - old_score AS score_shift,
    CASE WHEN old_score IS NULL THEN 'new_farm' WHEN earlier.report_id != latest.report_id THEN 'own_report'
         WHEN score_shift != 0 THEN 'population' ELSE 'unchanged' END AS cause
FROM gold_farms AS latest
LEFT JOIN (SELECT * FROM scored_records WHERE kind = 'before_2025') AS earlier USING (farmer_id)
