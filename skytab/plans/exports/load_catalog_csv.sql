WITH content AS (
    SELECT file_id, line_no, regexp_replace(line_text, '\r$', '') AS line FROM catalog_lines WHERE line != ''
), split AS (
    SELECT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           if(regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+'),
              [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)],
              NULL) AS fields
    FROM content
), headers AS (
    SELECT file_id, fields AS names FROM split WHERE is_header
), data_lines AS (
    SELECT * FROM split JOIN headers USING (file_id) WHERE NOT is_header AND len(fields) <= len(names)
), cells AS (
    SELECT file_id, line_no, column_name, column_type,
           if(column_type = 'VARCHAR', raw, trim(raw, ' ')) AS spelled,
           if(spelled IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, spelled) AS value
    FROM (SELECT *, fields[list_position(names, column_name)] AS raw
          FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM data_lines))
    JOIN (DESCRIBE sky_objects) USING (column_name)
), records AS (
    SELECT file_id, line_no, map_from_entries(list((column_name, value))) AS record
    FROM cells
    GROUP BY file_id, line_no
    HAVING bool_and(CASE
        WHEN value IS NULL OR column_type = 'VARCHAR' THEN true
        WHEN column_type = 'DOUBLE' THEN regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|-?inf')
        WHEN NOT regexp_full_match(value, '[+-]?\d+') THEN false
        WHEN column_type = 'BIGINT' THEN try_cast(value AS BIGINT) IS NOT NULL
        ELSE try_cast(value AS INT) IS NOT NULL END)
)
SELECT file_id, line_no,
       record['objid']::BIGINT AS objid, record['u']::DOUBLE AS u,
       record['g']::DOUBLE AS g, record['r']::DOUBLE AS r,
       record['i']::DOUBLE AS i, record['z']::DOUBLE AS z,
       record['redshift']::DOUBLE AS redshift, record['ra']::DOUBLE AS ra,
       record['dec']::DOUBLE AS "dec", record['u_err']::DOUBLE AS u_err,
       record['g_err']::DOUBLE AS g_err, record['r_err']::DOUBLE AS r_err,
       record['i_err']::DOUBLE AS i_err, record['z_err']::DOUBLE AS z_err,
       record['redshift_err']::DOUBLE AS redshift_err, record['proper_motion']::DOUBLE AS proper_motion,
       record['camcol']::INT AS camcol, record['mjd']::INT AS mjd,
       record['run']::BIGINT AS run, record['field'] AS field,
       record['campaign'] AS campaign, record['remarks'] AS remarks,
       record['class'] AS class
FROM records
WHERE record['objid'] IS NOT NULL
