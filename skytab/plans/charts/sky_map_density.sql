SELECT ((floor(ra) % 360 + 360) % 360)::INT AS ra_cell, least(floor("dec"), 89)::INT AS dec_cell,
       coalesce(class, 'unlabelled') AS class, count(*) AS n, avg(r) FILTER (isfinite(r)) AS mean_r
FROM sky_objects
WHERE isfinite(ra) AND "dec" BETWEEN -90 AND 90
GROUP BY 1, 2, 3
