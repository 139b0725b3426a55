WITH points AS (
    SELECT 'g_r' AS color, g - r AS x FROM sky_objects WHERE isfinite(g - r)
    UNION ALL SELECT 'r_i', r - i FROM sky_objects WHERE isfinite(r - i)
), ranged AS (
    SELECT *, if(min(x) OVER span = max(x) OVER span, 0.5, 0) AS margin,
           min(x) OVER span - margin AS lo, max(x) OVER span + margin AS hi
    FROM points
    WINDOW span AS (PARTITION BY color)
), counts AS (
    SELECT color, least(49, floor(50 * (x - lo) / (hi - lo))) AS bin, count(*) AS n FROM ranged GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(50))::INT AS bin FROM (SELECT DISTINCT color, lo, hi FROM ranged)
)
SELECT color, grid.bin, lo + grid.bin * (hi - lo) / 50 AS bin_low,
       lo + (grid.bin + 1) * (hi - lo) / 50 AS bin_high, coalesce(n, 0) AS n
FROM grid LEFT JOIN counts USING (color, bin)
