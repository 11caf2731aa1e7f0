-- Default rates in and from each band of fifty score points.
WITH bands AS (
    SELECT start::INT AS band_start, if(start = 850, 900, start + 49) AS band_end
    FROM range(300, 900, 50) AS starts (start)
)
SELECT band_start,
    (SELECT count(*) FROM gold_farms WHERE synthetic_agri_cibil BETWEEN band_start AND band_end) AS farms,
    count(*) FILTER (synthetic_agri_cibil <= band_end) AS loans,
    count(*) FILTER (synthetic_agri_cibil <= band_end AND defaulted = 1) AS defaults,
    avg(defaulted) FILTER (synthetic_agri_cibil <= band_end) AS default_rate,
    avg(defaulted) AS rate_at_or_above
FROM bands
LEFT JOIN build_default_training_set ON synthetic_agri_cibil >= band_start
GROUP BY band_start, band_end
