WITH points AS (
    SELECT g - r AS x, r - i AS y FROM sky_objects WHERE isfinite(g) AND isfinite(r) AND isfinite(i)
), placed AS (
    SELECT min(x) OVER () AS x0, max(x) OVER () - x0 AS width, min(y) OVER () AS y0, max(y) OVER () - y0 AS height,
           if(width = 0, 0, 30 * (x - x0) / width) AS a, if(height = 0, 0, 30 * (y - y0) / height) AS b
    FROM points
), cells AS (
    SELECT *, least(29, floor(a))::INT AS cell_x, least(29, floor(b))::INT AS cell_y FROM placed
)
SELECT cell_x, cell_y, x0 + (cell_x + 0.5) * width / 30 AS g_r, y0 + (cell_y + 0.5) * height / 30 AS r_i,
       count(*) AS n
FROM cells
GROUP BY ALL
