SELECT objid, ra, "dec", if(isfinite(r), r, NULL) AS magnitude,
       CASE class WHEN 'STAR' THEN 'Star' WHEN 'GALAXY' THEN 'Galaxy' WHEN 'QSO' THEN 'Quasar' ELSE class END
           AS display_name
FROM sky_objects
WHERE isfinite(ra) AND "dec" BETWEEN -90 AND 90
