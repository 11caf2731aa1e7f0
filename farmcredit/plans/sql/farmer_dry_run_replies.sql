-- What a dry run of the farmer advice gets back.
SELECT farmer_id, synthetic_agri_cibil, if(farmer_id % 7 = 0, NULL, 'plan ' || farmer_id) AS reply,
    if(reply IS NULL, 'rules', 'generator') AS advice_source
FROM gold_farms
