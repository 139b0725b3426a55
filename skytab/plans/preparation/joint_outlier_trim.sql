WITH outlying AS (
    SELECT objid, quantile_cont(value, 0.25) OVER own AS q1, quantile_cont(value, 0.75) OVER own AS q3
    FROM sky_objects UNPIVOT (value FOR feature IN (u, g, r, i, z, redshift))
    WHERE isfinite(value)
    WINDOW own AS (PARTITION BY feature)
    QUALIFY value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
)
SELECT * FROM sky_objects ANTI JOIN outlying USING (objid)
