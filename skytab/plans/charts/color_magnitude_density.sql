WITH points AS (
    SELECT g - r AS x, r AS y FROM sky_objects WHERE isfinite(g) AND isfinite(r)
), placed AS (
    SELECT min(x) OVER () AS x0, max(x) OVER () - x0 AS width, min(y) OVER () AS y0, max(y) OVER () - y0 AS height,
           if(width = 0, 0, 30 * (x - x0) / width) AS a, if(height = 0, 0, 17 * (y - y0) / height) AS b
    FROM points
), cells AS (
    SELECT *,
           (a - round_even(a, 0)) ** 2 + 3 * (b - round_even(b, 0)) ** 2
               < (a - floor(a) - 0.5) ** 2 + 3 * (b - floor(b) - 0.5) ** 2 AS whole,
           if(whole, 2 * round_even(a, 0), 2 * floor(a) + 1)::INT AS cell_x,
           if(whole, 2 * round_even(b, 0), 2 * floor(b) + 1)::INT AS cell_y
    FROM placed
)
SELECT cell_x, cell_y, x0 + cell_x * width / 60 AS g_r, y0 + cell_y * height / 34 AS r, count(*) AS n
FROM cells
GROUP BY ALL
