-- The distribution of scores in each district and over all farms.
SELECT area, count(*) AS farms, min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score,
    median(score::DOUBLE) AS median_score, stddev_pop(score) AS score_spread,
    count(*) FILTER (score < 650) AS below_650, count(*) FILTER (score > 750) AS above_750,
    count(*) FILTER (filled_count > 0) AS filled_farms
FROM (
    SELECT unnest([coalesce(district_id::VARCHAR, 'unknown'), 'all']) AS area, synthetic_agri_cibil AS score,
        filled_count
    FROM gold_farms
)
GROUP BY area
