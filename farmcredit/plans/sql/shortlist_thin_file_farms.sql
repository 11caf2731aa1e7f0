-- Each district's ten safest creditworthy farmers without any loan.
SELECT district_id,
    row_number() OVER (
        PARTITION BY district_id ORDER BY default_probability, synthetic_agri_cibil DESC, farmer_id
    )::INT AS shortlist_rank,
    farmer_id, synthetic_agri_cibil, default_probability
FROM farm_risks
ANTI JOIN loan_history USING (farmer_id)
WHERE district_id IS NOT NULL AND synthetic_agri_cibil >= 650
QUALIFY shortlist_rank <= 10
