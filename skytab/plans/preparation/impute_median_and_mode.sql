WITH finite AS (
    SELECT objid, run, field, campaign, remarks, class,
           if(isfinite(COLUMNS(* EXCLUDE (objid, run, field, campaign, remarks, class))::DOUBLE),
              COLUMNS(* EXCLUDE (objid, run, field, campaign, remarks, class))::DOUBLE, NULL)
    FROM sky_objects
), modes AS (
    SELECT name, first(value ORDER BY n DESC, value) AS value
    FROM (SELECT name, value, count(*) AS n
          FROM sky_objects UNPIVOT (value FOR name IN (field, campaign, remarks, class)) GROUP BY ALL)
    GROUP BY name
)
SELECT objid,
       coalesce(COLUMNS(* EXCLUDE (objid, run, field, campaign, remarks, class)),
                median(COLUMNS(* EXCLUDE (objid, run, field, campaign, remarks, class))) OVER ()),
       run,
       coalesce(field, (SELECT value FROM modes WHERE name = 'field')) AS field,
       coalesce(campaign, (SELECT value FROM modes WHERE name = 'campaign')) AS campaign,
       coalesce(remarks, (SELECT value FROM modes WHERE name = 'remarks')) AS remarks,
       coalesce(class, (SELECT value FROM modes WHERE name = 'class')) AS class
FROM finite
