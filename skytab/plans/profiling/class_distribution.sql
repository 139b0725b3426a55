SELECT class,
       CASE class WHEN 'STAR' THEN 'Star' WHEN 'GALAXY' THEN 'Galaxy' WHEN 'QSO' THEN 'Quasar' ELSE class END
           AS display_name,
       (row_number() OVER (ORDER BY class) - 1)::INT AS code,
       count(*) AS n,
       count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, class)::INT AS position
FROM sky_objects
WHERE class IS NOT NULL
GROUP BY class
