-- Mean score and risk with one measure set to each of five points of its range.
SELECT change AS measure_name, change_no::INT AS grid_no, measures[change] AS measure_value, avg(score) AS mean_score,
    avg(default_probability) AS mean_default_probability
FROM rated_farms
WHERE map_contains(measures, change)
GROUP BY ALL
