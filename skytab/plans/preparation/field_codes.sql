SELECT field, row_number() OVER (ORDER BY field) - 1 AS code
FROM (SELECT DISTINCT coalesce(field, 'nan') AS field FROM sky_objects)
