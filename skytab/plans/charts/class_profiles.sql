WITH complete AS (
    SELECT class, u, g, r, i FROM sky_objects
    WHERE class IS NOT NULL AND isfinite(u) AND isfinite(g) AND isfinite(r) AND isfinite(i)
), standardised AS (
    SELECT class, feature,
           coalesce((value - avg(value) OVER own) / nullif(stddev_pop(value) OVER own, 0), 0) AS score
    FROM complete UNPIVOT (value FOR feature IN (u, g, r, i))
    WINDOW own AS (PARTITION BY feature)
)
SELECT class, feature, count(*) AS n, avg(score) AS mean, stddev_pop(score) AS std
FROM standardised
GROUP BY ALL
