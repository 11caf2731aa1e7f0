-- Each farm's place among the farms of its district and crop.
WITH farms AS (
    SELECT farmer_id, district_id, raw_score, percentile,
        nullif(translate(trim(crop, ' ' || chr(9)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
            AS crop
    FROM gold_farms
)
SELECT farmer_id, district_id, crop, count(*) OVER (PARTITION BY district_id, crop) AS peers,
    rank() OVER (PARTITION BY district_id, crop ORDER BY raw_score DESC) AS peer_rank,
    (rank() OVER rising - 1 + count(*) OVER rising) / 2 / peers AS peer_percentile, percentile
FROM farms
WINDOW rising AS (PARTITION BY district_id, crop ORDER BY raw_score)
