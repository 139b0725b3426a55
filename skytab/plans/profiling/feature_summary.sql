WITH features AS (
    SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS place
    FROM (SELECT ['u', 'g', 'r', 'i', 'z', 'redshift', 'ra', 'dec', 'u_err', 'g_err', 'r_err', 'i_err', 'z_err',
            'redshift_err', 'proper_motion', 'camcol', 'mjd'] AS names)
), present AS (
    SELECT feature, value
    FROM sky_objects UNPIVOT (value FOR feature IN (
        u, g, r, i, z, redshift, ra, "dec", u_err, g_err, r_err, i_err, z_err,
        redshift_err, proper_motion, camcol, mjd))
    WHERE isfinite(value)
)
SELECT feature,
       (SELECT count(*) FROM sky_objects) - count(value) AS missing_count,
       100 - 100 * count(value) / nullif((SELECT count(*) FROM sky_objects), 0) AS missing_pct,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value, max(value) AS max_value,
       count(DISTINCT value) AS distinct_count
FROM features LEFT JOIN present USING (feature)
GROUP BY feature
