WITH sorted AS (
    SELECT redshift,
           CASE WHEN redshift <= 0.1 THEN 'very_low' WHEN redshift <= 0.5 THEN 'low'
                WHEN redshift <= 1 THEN 'medium' WHEN redshift > 1 THEN 'high' END AS category
    FROM sky_objects WHERE isfinite(redshift)
)
SELECT category, ordinal, count(redshift) AS n, count(*) FILTER (redshift > 0) AS n_positive
FROM (VALUES ('very_low', 0), ('low', 1), ('medium', 2), ('high', 3)) AS categories(category, ordinal)
LEFT JOIN sorted USING (category)
GROUP BY ALL
