-- Each stored model's features in its own order.
SELECT model_name, unnest(features) AS feature, unnest(range(len(features)))::INT AS feature_no
FROM (
    SELECT DISTINCT model_name, if(model_name = 'default_risk',
        ['farm_size_ha', 'fertilizer_kg', 'crop_yield_kg_ha', 'rainfall_mm', 'soil_quality', 'synthetic_agri_cibil'],
        ['education', 'self_employed', 'no_of_dependents', 'income_annum', 'loan_amount', 'loan_term', 'cibil_score',
         'residential_assets_value', 'commercial_assets_value', 'luxury_assets_value', 'bank_asset_value']
    ) AS features
    FROM forest_nodes
)
