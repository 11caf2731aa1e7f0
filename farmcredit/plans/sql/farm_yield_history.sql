-- Figures over each farmer's last readable yield of every year.
WITH yearly AS (
    SELECT farmer_id, year(reported_at)::INT AS report_year, crop_yield_kg_ha AS harvest
    FROM farm_records
    WHERE kind = 'report' AND farmer_id IS NOT NULL AND harvest IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY farmer_id, report_year ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT farmer_id, count(*)::INT AS years_reported, max(report_year) AS last_year,
    arg_max(harvest, report_year) AS last_yield, avg(harvest) AS mean_yield, min(harvest) AS worst_yield,
    round(stddev_pop(harvest), 6) AS yield_spread,
    if(count(*) > 1, round(regr_slope(harvest, report_year), 6), NULL) AS yield_trend
FROM yearly
GROUP BY farmer_id
