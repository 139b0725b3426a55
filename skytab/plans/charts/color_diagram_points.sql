SELECT objid, g - r AS g_r, if(isfinite(i), r - i, NULL) AS r_i, r,
       CASE class WHEN 'STAR' THEN 'Star' WHEN 'GALAXY' THEN 'Galaxy' WHEN 'QSO' THEN 'Quasar' ELSE class END
           AS display_name
FROM sky_objects
WHERE isfinite(g) AND isfinite(r)
