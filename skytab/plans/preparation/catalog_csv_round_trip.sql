SELECT * FROM sky_objects
