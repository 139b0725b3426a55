WITH gaps AS (
    SELECT coalesce(NOT isfinite(COLUMNS(* EXCLUDE (field, campaign, remarks, class))::DOUBLE), true),
           COLUMNS(['field', 'campaign', 'remarks', 'class']) IS NULL
    FROM sky_objects
), missing AS (
    UNPIVOT (SELECT coalesce(sum(COLUMNS(*)::INT), 0)::BIGINT FROM gaps)
    ON COLUMNS(*) INTO NAME column_name VALUE missing_count
), shares AS (
    SELECT *, 100 * missing_count / nullif((SELECT count(*) FROM sky_objects), 0) AS missing_pct
    FROM missing
    JOIN (SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE sky_objects)) USING (column_name)
)
SELECT column_name, missing_count, missing_pct,
       CASE WHEN missing_pct > 5 THEN 'high' WHEN missing_pct > 0 THEN 'low' ELSE 'none' END AS severity,
       row_number() OVER (ORDER BY missing_count DESC, place)::INT AS position
FROM shares
