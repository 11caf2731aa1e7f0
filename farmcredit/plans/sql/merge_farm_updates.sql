-- Each farmer's current report, compared with the one known before 2025.
SELECT farmer_id, latest.report_id, latest.district_id, latest.reported_at, latest.farm_size_ha, latest.fertilizer_kg,
    latest.crop_yield_kg_ha,
    CASE WHEN earlier.report_id IS NULL THEN 'inserted' WHEN earlier.report_id = latest.report_id THEN 'kept'
         ELSE 'updated' END AS change_kind
FROM (SELECT * FROM farm_records WHERE kind = 'current') AS latest
LEFT JOIN (SELECT * FROM farm_records WHERE kind = 'before_2025') AS earlier USING (farmer_id)
