-- All values of each measure among the current farms, before filling.
SELECT measure_name, count(given) AS present_count, count(*) - count(given) AS missing_count,
    list(given) FILTER (given IS NOT NULL) AS present_values
FROM farm_measures
WHERE kind = 'current'
GROUP BY measure_name
