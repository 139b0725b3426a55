WITH cells AS (
    SELECT class, feature, if(isfinite(value), value, NULL) AS x
    FROM sky_objects UNPIVOT INCLUDE NULLS (value FOR feature IN (u, g, r, i, z, redshift))
    WHERE class IS NOT NULL
)
SELECT class, feature, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
       if(avg(x) = 0, 0, stddev_samp(x) / avg(x)) AS variation
FROM cells
GROUP BY class, feature
