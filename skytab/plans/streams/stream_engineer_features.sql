WITH inputs AS (
    SELECT detection_id, objid, observed_at,
           if(isfinite(COLUMNS('^(u|g|r|i|z|redshift|ra|dec)$')), COLUMNS('^(u|g|r|i|z|redshift|ra|dec)$'), NULL)
    FROM (SELECT DISTINCT * FROM new_detections)
)
SELECT detection_id, objid, observed_at,
       u - g AS u_g, g - r AS g_r, r - i AS r_i, i - z AS i_z, g - i AS g_i,
       if(g = 0, 0, u / g) AS u_g_ratio, if(r = 0, 0, u / r) AS u_r_ratio,
       if(i = 0, 0, u / i) AS u_i_ratio, if(z = 0, 0, u / z) AS u_z_ratio,
       if(r = 0, 0, g / r) AS g_r_ratio, if(i = 0, 0, g / i) AS g_i_ratio,
       if(z = 0, 0, g / z) AS g_z_ratio, if(i = 0, 0, r / i) AS r_i_ratio,
       if(z = 0, 0, r / z) AS r_z_ratio, if(z = 0, 0, i / z) AS i_z_ratio,
       sqrt((ra - 266.4) ** 2 + ("dec" + 29) ** 2) AS distance_from_gc, abs("dec") AS abs_galactic_lat,
       ln(1 + abs(redshift)) AS log_redshift,
       CASE WHEN redshift <= 0.1 THEN 'very_low' WHEN redshift <= 0.5 THEN 'low'
            WHEN redshift <= 1 THEN 'medium' WHEN redshift > 1 THEN 'high' END AS redshift_category,
       coalesce(list_sum([u, g, r, i, z]), 0) AS total_magnitude, list_avg([u, g, r, i, z]) AS mean_magnitude,
       list_stddev_samp([u, g, r, i, z]) AS magnitude_std,
       nullif(pow(10, -0.4 * COLUMNS('^([ugriz])$')), 'infinity') AS '\1_flux',
       redshift ** 2 AS redshift_squared, redshift ** 3 AS redshift_cubed
FROM inputs
