SELECT * FROM sky_objects ORDER BY objid LIMIT 50
