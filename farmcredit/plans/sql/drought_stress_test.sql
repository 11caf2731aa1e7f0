-- Scores and risks per district under each drought.
SELECT change_no::INT AS cut_percent, district_id, count(*) AS farms, avg(score) AS mean_score,
    count(*) FILTER (score < 650) AS below_650, avg(default_probability) AS mean_default_probability
FROM rated_farms
WHERE change = 'drought'
GROUP BY ALL
