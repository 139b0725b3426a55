WITH cells AS (
    SELECT make_timestamp(epoch_us(coalesce(observed_at, received_at)))::DATE AS day, feature,
           if(isfinite(value), value, NULL) AS x
    FROM (SELECT DISTINCT * FROM new_detections)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (u, g, r, i, z, redshift))
)
SELECT day, feature, count(*) AS n, count(*) - count(x) AS missing_count,
       CASE WHEN 20 * missing_count > n THEN 'high' WHEN missing_count > 0 THEN 'low' ELSE 'none' END AS severity,
       avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value, max(x) AS max_value
FROM cells
GROUP BY day, feature
