-- The widest gap between each year's distribution of a feature and that of the past decisions.
WITH observed AS (
    SELECT origin, year(submitted_at)::INT AS submit_year,
        unnest(map_keys(features)) AS feature, unnest(map_values(features)) AS value
    FROM checked_forms
    WHERE violations = '' AND (origin = 'application' OR origin = 'decision' AND approved IN (0, 1))
), pooled AS (
    SELECT years.submit_year, feature, value, (origin = 'application')::INT AS incoming
    FROM (SELECT DISTINCT submit_year FROM observed WHERE origin = 'application') AS years, observed
    WHERE origin = 'decision' OR observed.submit_year = years.submit_year
), shares AS (
    SELECT *, sum(incoming) OVER up_to / sum(incoming) OVER whole AS year_share,
        sum(1 - incoming) OVER up_to / nullif(sum(1 - incoming) OVER whole, 0) AS baseline_share
    FROM pooled
    WINDOW whole AS (PARTITION BY submit_year, feature), up_to AS (PARTITION BY submit_year, feature ORDER BY value)
)
SELECT submit_year, feature, sum(incoming)::BIGINT AS applications, avg(value) FILTER (incoming = 0) AS baseline_mean,
    avg(value) FILTER (incoming = 1) AS year_mean, max(abs(year_share - baseline_share)) AS distance
FROM shares
GROUP BY ALL
