WITH counted AS (
    SELECT DISTINCT * FROM model_predictions WHERE actual IN (0, 1, 2) AND predicted IN (0, 1, 2)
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
SELECT * FROM areas
