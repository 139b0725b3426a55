WITH features AS (
    SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS place
    FROM (SELECT ['u', 'g', 'r', 'i', 'z', 'redshift', 'ra', 'dec'] AS names)
), pairs AS (
    SELECT a.feature AS feature_a, a.place AS place_a, b.feature AS feature_b, b.place AS place_b
    FROM features AS a, features AS b
), cells AS (
    SELECT row_no, feature, value
    FROM (SELECT row_number() OVER (ORDER BY objid) AS row_no, * FROM sky_objects)
    UNPIVOT (value FOR feature IN (
        u, g, r, i, z, redshift, ra, "dec"))
    WHERE isfinite(value)
), paired AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.value AS x, b.value AS y
    FROM cells AS a JOIN cells AS b USING (row_no)
), ranked AS (
    SELECT feature_a, feature_b,
           (rank() OVER by_x + count(*) OVER by_x) / 2 AS x, (rank() OVER by_y + count(*) OVER by_y) / 2 AS y
    FROM paired
    WINDOW by_x AS (PARTITION BY feature_a, feature_b ORDER BY paired.x),
           by_y AS (PARTITION BY feature_a, feature_b ORDER BY paired.y)
), matrix AS (
    SELECT feature_a, feature_b, place_a, place_b, count(x) AS n,
           if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
    FROM pairs LEFT JOIN ranked USING (feature_a, feature_b)
    GROUP BY ALL
)
SELECT feature_a, feature_b, n, correlation FROM matrix
