-- The percentile at which each score begins under the skew-normal with shape -4, scale 100 and mean 725.
-- The probability at z is the bivariate normal's mass in a wedge, integrated by angle with Simpson's rule.
WITH edges AS (
    SELECT score::INT AS score, (score - 0.5 - 725) / 100 - 4 / sqrt(17) * sqrt(2 / pi()) AS z
    FROM range(301, 901) AS scores (score)
), wedges AS (
    SELECT score, z, if(z < 0, -atan(4), atan(4)) AS start, (pi() / 2 - start) / 4000 AS step FROM edges
), masses AS (
    SELECT score, z,
        sum(
            CASE WHEN point IN (0, 4000) THEN 1 WHEN point % 2 = 1 THEN 4 ELSE 2 END
            * exp(-z * z / 2 / pow(cos(start + point * step), 2)) * step / 3 / pi()
        ) AS mass
    FROM wedges, range(4001) AS points (point)
    GROUP BY score, z
)
SELECT score, if(z < 0, mass, 1 - mass) AS from_percentile FROM masses
UNION ALL
SELECT 300, 0
