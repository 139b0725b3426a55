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
SELECT model, sum(support)::BIGINT AS n, sum(hits) / sum(support) AS accuracy,
       avg(p) AS precision_macro, avg(r) AS recall_macro, avg(f) AS f1_macro,
       weighted_avg(p, support) AS precision_weighted, weighted_avg(r, support) AS recall_weighted,
       weighted_avg(f, support) AS f1_weighted
FROM per_class
GROUP BY model
ORDER BY f1_macro DESC, model
LIMIT 1
