SELECT objid, class,
       (5 * (row_number() OVER (own ORDER BY objid) - 1) // count(*) OVER own)::INT AS fold
FROM (SELECT DISTINCT * FROM sky_objects WHERE class IS NOT NULL)
WINDOW own AS (PARTITION BY class)
