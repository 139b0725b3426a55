WITH training AS (
    SELECT DISTINCT objid, class, u, g, r, i, z, redshift FROM sky_objects
    WHERE class IN ('GALAXY', 'QSO', 'STAR') AND isfinite(u + g + r + i + z + redshift)
), cells AS (
    SELECT * FROM training UNPIVOT (value FOR feature IN (u, g, r, i, z, redshift))
), widest AS (
    SELECT max(spread) AS spread FROM (SELECT var_pop(value) AS spread FROM cells GROUP BY feature)
), normals AS (
    SELECT class, feature, count(*) / (SELECT count(*) FROM training) AS prior, avg(value) AS center,
           var_pop(value) + 1e-9 * (SELECT spread FROM widest) AS spread
    FROM cells WHERE (SELECT spread FROM widest) > 0 GROUP BY class, feature
), detections AS (
    SELECT DISTINCT * FROM new_detections WHERE isfinite(u + g + r + i + z + redshift)
), evidence AS (
    SELECT detection_id, class,
           ln(prior) - sum(ln(2 * pi() * spread) + (value - center) ** 2 / spread) / 2 AS log_density
    FROM detections UNPIVOT (value FOR feature IN (u, g, r, i, z, redshift)) JOIN normals USING (feature)
    GROUP BY detection_id, class, prior
), odds AS (
    SELECT *, exp(log_density - max(log_density) OVER (PARTITION BY detection_id)) AS weight FROM evidence
), posterior AS (
    SELECT detection_id, class, weight / sum(weight) OVER (PARTITION BY detection_id) AS p FROM odds
)
SELECT detection_id,
       max(if(class = 'GALAXY' AND p >= 1e-12, p, 0)) AS p_galaxy,
       max(if(class = 'QSO' AND p >= 1e-12, p, 0)) AS p_qso,
       max(if(class = 'STAR' AND p >= 1e-12, p, 0)) AS p_star,
       first(class ORDER BY p DESC, class) AS predicted
FROM posterior
GROUP BY detection_id
