SELECT objid, u, g, r,
       CASE class WHEN 'STAR' THEN 'Star' WHEN 'GALAXY' THEN 'Galaxy' WHEN 'QSO' THEN 'Quasar' ELSE class END
           AS display_name,
       if(isfinite(r_err), 10 * r_err, NULL) AS marker_size,
       printf('Type: %s<br>u: %.3f<br>g: %.3f<br>r: %.3f', coalesce(display_name, 'nan'), u, g, r) AS hover_text
FROM sky_objects
WHERE isfinite(u) AND isfinite(g) AND isfinite(r)
