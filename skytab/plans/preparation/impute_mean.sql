WITH finite AS (
    SELECT objid, if(isfinite(COLUMNS(* EXCLUDE (objid))), COLUMNS(* EXCLUDE (objid)), NULL)
    FROM (SELECT objid, u, g, r, i, z, redshift FROM sky_objects)
)
SELECT objid, coalesce(COLUMNS(* EXCLUDE (objid)), avg(COLUMNS(* EXCLUDE (objid))) OVER ()) FROM finite
