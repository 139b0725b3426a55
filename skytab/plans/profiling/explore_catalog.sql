WITH gaps AS (
    SELECT coalesce(NOT isfinite(COLUMNS(* EXCLUDE (field, campaign, remarks, class))::DOUBLE), true),
           COLUMNS(['field', 'campaign', 'remarks', 'class']) IS NULL
    FROM sky_objects
), missing AS (
    UNPIVOT (SELECT coalesce(sum(COLUMNS(*)::INT), 0)::BIGINT FROM gaps)
    ON COLUMNS(*) INTO NAME column_name VALUE missing_count
), features AS (
    SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS place
    FROM (SELECT ['u', 'g', 'r', 'i', 'z', 'redshift', 'ra', 'dec', 'u_err', 'g_err', 'r_err', 'i_err', 'z_err',
            'redshift_err', 'proper_motion', 'camcol', 'mjd'] AS names)
), present AS (
    SELECT feature, value
    FROM sky_objects UNPIVOT (value FOR feature IN (
        u, g, r, i, z, redshift, ra, "dec", u_err, g_err, r_err, i_err, z_err,
        redshift_err, proper_motion, camcol, mjd))
    WHERE isfinite(value)
), described AS (
    SELECT feature, count(value)::DOUBLE AS "count", avg(value) AS mean, stddev_samp(value) AS std,
           min(value) AS "min", quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
           quantile_cont(value, 0.75) AS q75, max(value) AS "max"
    FROM features LEFT JOIN present USING (feature)
    GROUP BY feature
), classes AS (
    SELECT class, count(*)::DOUBLE AS "count", count(*) / sum(count(*)) OVER () AS share
    FROM sky_objects WHERE class IS NOT NULL GROUP BY class
), types AS (
    SELECT CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(column_type) END AS kind
    FROM (DESCRIBE sky_objects)
)
SELECT 'table' AS section, 'all' AS item, 'rows' AS statistic, count(*)::DOUBLE AS value FROM sky_objects
UNION ALL SELECT 'table', 'all', 'columns', count(*) FROM types
UNION ALL SELECT 'table', 'all', 'complete_rows', count(*) FROM gaps WHERE NOT COLUMNS(*)
UNION ALL SELECT 'table', 'all', 'duplicate_rows',
                 count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sky_objects)) FROM sky_objects
UNION ALL SELECT 'type', kind, 'columns', count(*) FROM types GROUP BY kind
UNION ALL SELECT 'missing', column_name, 'count', missing_count FROM missing WHERE missing_count > 0
UNION ALL SELECT 'class', class, statistic, value FROM classes UNPIVOT (value FOR statistic IN ("count", share))
UNION ALL SELECT 'describe', feature, statistic, value
FROM described UNPIVOT INCLUDE NULLS (value FOR statistic IN ("count", mean, std, "min", q25, q50, q75, "max"))
