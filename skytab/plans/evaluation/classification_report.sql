WITH counted AS (
    SELECT DISTINCT * FROM model_predictions WHERE actual IN (0, 1, 2) AND predicted IN (0, 1, 2)
), per_class AS (
    SELECT model, code, count(*) FILTER (actual = code) AS support, count(*) FILTER (predicted = code) AS chosen,
           count(*) FILTER (actual = code AND predicted = code) AS hits,
           if(chosen = 0, 0, hits / chosen) AS p, if(support = 0, 0, hits / support) AS r,
           if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM (SELECT *, unnest([0, 1, 2]) AS code FROM counted)
    GROUP BY model, code
    HAVING support + chosen > 0
)
SELECT model, ['GALAXY', 'QSO', 'STAR'][code + 1] AS item, p AS "precision", r AS recall, f AS f1, support
FROM per_class
UNION ALL
SELECT model, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM per_class GROUP BY model
UNION ALL
SELECT model, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support),
       sum(support)::BIGINT
FROM per_class GROUP BY model
UNION ALL
SELECT model, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT FROM per_class GROUP BY model
