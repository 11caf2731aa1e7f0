-- How scores move when the whole population is scored without one measure.
WITH weighed AS (
    SELECT record_no, omitted.measure_name, round(sum(kept.weight * kept.scaled ORDER BY kept.weight DESC), 9) AS raw
    FROM farm_measures AS omitted
    JOIN farm_measures AS kept USING (kind, record_no)
    WHERE kind = 'current' AND kept.measure_name != omitted.measure_name
    GROUP BY ALL
), ranked AS (
    SELECT measure_name, synthetic_agri_cibil AS ordinary,
        (rank() OVER (PARTITION BY measure_name ORDER BY raw) - 1 + count(*) OVER (PARTITION BY measure_name, raw) / 2)
            / count(*) OVER (PARTITION BY measure_name) AS share
    FROM weighed
    JOIN gold_farms USING (record_no)
)
SELECT measure_name, count(*) AS farms, count(*) FILTER (score != ordinary) AS changed_farms,
    avg(abs(score - ordinary)) AS mean_abs_shift, max(abs(score - ordinary)) AS max_abs_shift,
    count(*) FILTER (ordinary >= 650 AND score < 650) AS fell_below_650,
    count(*) FILTER (ordinary < 650 AND score >= 650) AS rose_to_650
FROM ranked
ASOF JOIN score_cut_points ON share >= from_percentile
GROUP BY measure_name
