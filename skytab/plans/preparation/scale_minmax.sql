WITH finite AS (
    SELECT objid, if(isfinite(COLUMNS(* EXCLUDE (objid))), COLUMNS(* EXCLUDE (objid)), NULL)
    FROM (SELECT objid, u, g, r, i, z, redshift, ra, "dec" FROM sky_objects)
)
SELECT objid,
       (COLUMNS(* EXCLUDE (objid)) - min(COLUMNS(* EXCLUDE (objid))) OVER ()) / coalesce(
           nullif(max(COLUMNS(* EXCLUDE (objid))) OVER () - min(COLUMNS(* EXCLUDE (objid))) OVER (), 0), 1)
FROM finite
