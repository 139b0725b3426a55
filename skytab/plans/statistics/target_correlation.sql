WITH features AS (
    SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS place
    FROM (SELECT ['u', 'g', 'r', 'i', 'z', 'redshift', 'ra', 'dec', 'u_err', 'g_err', 'r_err', 'i_err', 'z_err',
            'redshift_err', 'proper_motion', 'camcol', 'mjd'] AS names)
), codes AS (
    SELECT class, row_number() OVER (ORDER BY class) - 1 AS code
    FROM (SELECT DISTINCT class FROM sky_objects WHERE class IS NOT NULL)
), filled AS (
    SELECT feature, code,
           if(isfinite(value), value, avg(value) FILTER (isfinite(value)) OVER (PARTITION BY feature)) AS x,
           if(isfinite(value), value, NULL) AS known
    FROM (SELECT * FROM sky_objects JOIN codes USING (class))
    UNPIVOT INCLUDE NULLS (value FOR feature IN (
        u, g, r, i, z, redshift, ra, "dec", u_err, g_err, r_err, i_err, z_err,
        redshift_err, proper_motion, camcol, mjd))
), strengths AS (
    SELECT feature, abs(corr(x, code)) AS strength
    FROM filled GROUP BY feature HAVING min(known) < max(known) AND min(code) < max(code)
)
SELECT feature, strength, row_number() OVER (ORDER BY round(strength, 9) DESC, place)::INT AS position
FROM strengths JOIN features USING (feature)
QUALIFY position <= 10
