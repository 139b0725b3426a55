WITH ballots AS (
    SELECT DISTINCT * FROM model_predictions WHERE predicted IN (0, 1, 2)
), majority AS (
    SELECT objid, predicted, count(*)::INT AS votes, (sum(count(*)) OVER (PARTITION BY objid))::INT AS n_models
    FROM ballots
    GROUP BY objid, predicted
    QUALIFY row_number() OVER (PARTITION BY objid ORDER BY count(*) DESC, predicted) = 1
), ratings AS (
    SELECT model, avg(score) AS rating
    FROM (SELECT model, unnest(cv_scores) AS score FROM saved_models) WHERE isfinite(score) GROUP BY model
), weighted AS (
    SELECT objid, count(*)::INT AS n_models, sum(weight * p0) / sum(weight) AS p0,
           sum(weight * p1) / sum(weight) AS p1, sum(weight * p2) / sum(weight) AS p2
    FROM (SELECT *, coalesce(rating, 0.5) AS weight FROM ballots LEFT JOIN ratings USING (model))
    WHERE isfinite(p0) AND isfinite(p1) AND isfinite(p2)
    GROUP BY objid
    HAVING sum(weight) > 0
)
SELECT objid, 'weighted' AS method, n_models, p0, p1, p2,
       CASE round(greatest(p0, p1, p2), 12) WHEN round(p0, 12) THEN 0 WHEN round(p1, 12) THEN 1 ELSE 2 END
           AS predicted
FROM weighted
UNION ALL
SELECT objid, 'vote', n_models, NULL, NULL, NULL, predicted FROM majority ANTI JOIN weighted USING (objid)
