-- The percentile and score, against the current farms, of any raw score from from_raw_score up to the next row's.
WITH levels AS (
    SELECT raw_score, percentile, percentile + count(*) / 2 / sum(count(*)) OVER () AS just_above
    FROM gold_farms
    GROUP BY raw_score, percentile
), ranges AS (
    SELECT raw_score AS from_raw_score, percentile FROM levels
    UNION ALL
    SELECT raw_score + 1e-10, just_above FROM levels
    UNION ALL
    SELECT DISTINCT -1, 0 FROM levels
)
SELECT from_raw_score, percentile, score
FROM ranges
ASOF JOIN score_cut_points ON percentile >= from_percentile
