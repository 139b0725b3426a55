WITH features AS (
    SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS place
    FROM (SELECT ['u', 'g', 'r', 'i', 'z', 'redshift'] AS names)
), pairs AS (
    SELECT a.feature AS feature_a, a.place AS place_a, b.feature AS feature_b, b.place AS place_b
    FROM features AS a, features AS b
), cells AS (
    SELECT row_no, class, feature, value
    FROM (SELECT row_number() OVER (ORDER BY objid) AS row_no, * FROM sky_objects)
    UNPIVOT (value FOR feature IN (
        u, g, r, i, z, redshift))
    WHERE isfinite(value)
), paired AS (
    SELECT a.class, a.feature AS feature_a, b.feature AS feature_b, a.value AS x, b.value AS y
    FROM cells AS a JOIN cells AS b USING (row_no)
), codes AS (
    SELECT class, row_number() OVER (ORDER BY class) - 1 AS code
    FROM (SELECT DISTINCT class FROM sky_objects WHERE class IS NOT NULL)
)
SELECT feature_a, feature_b, count(code) AS n,
       CASE WHEN feature_a = feature_b THEN 0
            WHEN min(x * y) < max(x * y) AND min(code) < max(code) THEN abs(corr(x * y, code)) END AS strength
FROM pairs LEFT JOIN (paired JOIN codes USING (class)) USING (feature_a, feature_b)
GROUP BY feature_a, feature_b
