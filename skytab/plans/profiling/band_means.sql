SELECT feature, count(*) FILTER (isfinite(value)) AS n, avg(value) FILTER (isfinite(value)) AS mean
FROM sky_objects UNPIVOT INCLUDE NULLS (value FOR feature IN (u, g, r, i, z))
GROUP BY feature
