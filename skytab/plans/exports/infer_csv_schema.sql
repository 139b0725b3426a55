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
    SELECT file_id, position, column_name, line_no, coalesce(trim(fields[position], ' '), '') AS value,
           value IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') AS is_null
    FROM (SELECT file_id, generate_subscripts(names, 1)::INT AS position, unnest(names) AS column_name FROM headers)
    LEFT JOIN data_lines USING (file_id)
), typed AS (
    SELECT file_id, position, column_name, count(line_no) FILTER (is_null) AS null_count,
           CASE WHEN count(line_no) = 0 THEN 'string'
                WHEN bool_and(regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS BIGINT) IS NOT NULL)
                    THEN 'bigint'
                WHEN bool_and(is_null OR regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|-?inf'))
                    THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM cells
    GROUP BY file_id, position, column_name
)
SELECT *, (count(*) OVER (PARTITION BY file_id, inferred_type))::INT AS same_type_columns FROM typed
