WITH points AS (
    SELECT class, r AS x FROM sky_objects WHERE class IS NOT NULL AND isfinite(r)
), ranged AS (
    SELECT *, if(min(x) OVER span = max(x) OVER span, 0.5, 0) AS margin,
           min(x) OVER span - margin AS lo, max(x) OVER span + margin AS hi
    FROM points
    WINDOW span AS (PARTITION BY class)
), counts AS (
    SELECT class, least(29, floor(30 * (x - lo) / (hi - lo))) AS bin, count(*) AS n FROM ranged GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(30))::INT AS bin FROM (SELECT DISTINCT class, lo, hi FROM ranged)
)
SELECT class, grid.bin, lo + grid.bin * (hi - lo) / 30 AS bin_low,
       lo + (grid.bin + 1) * (hi - lo) / 30 AS bin_high, coalesce(n, 0) AS n
FROM grid LEFT JOIN counts USING (class, bin)
