WITH present AS (
    SELECT feature, value
    FROM sky_objects UNPIVOT (value FOR feature IN (u, g, r, i, z, redshift))
    WHERE isfinite(value)
), fences AS (
    SELECT feature, count(value) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM (SELECT unnest(['u', 'g', 'r', 'i', 'z', 'redshift']) AS feature) LEFT JOIN present USING (feature)
    GROUP BY feature
)
SELECT fences.*, count(*) FILTER (value < lower_fence OR value > upper_fence) AS outliers
FROM fences LEFT JOIN present USING (feature)
GROUP BY ALL
