WITH features AS (
    SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS place
    FROM (SELECT ['u', 'g', 'r', 'i', 'z', 'redshift', 'ra', 'dec', 'u_err', 'g_err', 'r_err', 'i_err', 'z_err',
            'redshift_err', 'proper_motion', 'camcol', 'mjd'] AS names)
), pairs AS (
    SELECT a.feature AS feature_a, a.place AS place_a, b.feature AS feature_b, b.place AS place_b
    FROM features AS a, features AS b
), cells AS (
    SELECT row_no, feature, value
    FROM (SELECT row_number() OVER (ORDER BY objid) AS row_no, * FROM sky_objects)
    UNPIVOT (value FOR feature IN (
        u, g, r, i, z, redshift, ra, "dec", u_err, g_err, r_err, i_err, z_err,
        redshift_err, proper_motion, camcol, mjd))
    WHERE isfinite(value)
), paired AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.value AS x, b.value AS y
    FROM cells AS a JOIN cells AS b USING (row_no)
), matrix AS (
    SELECT feature_a, feature_b, place_a, place_b, count(x) AS n,
           if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
    FROM pairs LEFT JOIN paired USING (feature_a, feature_b)
    GROUP BY ALL
), points AS (
    SELECT correlation AS x FROM matrix WHERE place_a < place_b AND correlation IS NOT NULL
), ranged AS (
    SELECT *, if(min(x) OVER span = max(x) OVER span, 0.5, 0) AS margin,
           min(x) OVER span - margin AS lo, max(x) OVER span + margin AS hi
    FROM points
    WINDOW span AS ()
), counts AS (
    SELECT least(29, floor(30 * (x - lo) / (hi - lo))) AS bin, count(*) AS n FROM ranged GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(30))::INT AS bin FROM (SELECT DISTINCT lo, hi FROM ranged)
)
SELECT grid.bin, lo + grid.bin * (hi - lo) / 30 AS bin_low,
       lo + (grid.bin + 1) * (hi - lo) / 30 AS bin_high, coalesce(n, 0) AS n,
       (SELECT avg(x) FROM points) AS mean_correlation
FROM grid LEFT JOIN counts USING (bin)
