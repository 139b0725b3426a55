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
), overall AS (
    SELECT model, sum(support)::BIGINT AS n, sum(hits) / sum(support) AS accuracy,
           weighted_avg(p, support) AS "precision", weighted_avg(r, support) AS recall,
           weighted_avg(f, support) AS f1
    FROM per_class GROUP BY model
), scored AS (
    SELECT model, actual, unnest([0, 1, 2]) AS class_code, unnest([p0, p1, p2]) AS score
    FROM counted WHERE isfinite(p0) AND isfinite(p1) AND isfinite(p2)
), ranked AS (
    SELECT *, actual = class_code AS positive,
           count(*) FILTER (actual = class_code) OVER (curve ORDER BY score DESC) AS tp,
           count(*) FILTER (actual != class_code) OVER (curve ORDER BY score DESC) AS fp,
           count(*) FILTER (actual != class_code) OVER (curve ORDER BY score) AS negatives_up_to,
           count(*) FILTER (actual = class_code) OVER curve AS positives,
           count(*) FILTER (actual != class_code) OVER curve AS negatives
    FROM scored
    WINDOW curve AS (PARTITION BY model, class_code)
    QUALIFY positives > 0 AND negatives > 0
), areas AS (
    SELECT model, class_code, positives, negatives,
           avg((negatives - fp + negatives_up_to) / 2 / negatives) AS roc_auc,
           avg(tp / (tp + fp)) AS average_precision
    FROM ranked WHERE positive GROUP BY ALL
)
SELECT overall.*, roc_auc, row_number() OVER (ORDER BY accuracy DESC, model)::INT AS position
FROM overall
LEFT JOIN (SELECT model, weighted_avg(roc_auc, positives) AS roc_auc FROM areas GROUP BY model) USING (model)
