WITH present AS (
    SELECT feature, class, value
    FROM sky_objects UNPIVOT (value FOR feature IN (u, g, r, i))
    WHERE class IS NOT NULL AND isfinite(value)
), boxes AS (
    SELECT feature, class, count(*) AS n, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM present GROUP BY ALL
)
SELECT boxes.*,
       least(q1, min(value) FILTER (value >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
       greatest(q3, max(value) FILTER (value <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
       count(*) FILTER (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM boxes JOIN present USING (feature, class)
GROUP BY boxes.feature, boxes.class, n, q1, median, q3
