WITH rated AS (
    SELECT DISTINCT study_id, model, feature, if(isfinite(importance), importance, NULL) AS x FROM importance_log
)
SELECT study_id, feature,
       max(x) FILTER (model = 'random_forest') AS random_forest,
       max(x) FILTER (model = 'extra_trees') AS extra_trees,
       max(x) FILTER (model = 'gradient_boosting') AS gradient_boosting,
       max(x) FILTER (model = 'decision_tree') AS decision_tree,
       count(x)::INT AS n_models, avg(x) AS mean_importance,
       row_number() OVER (PARTITION BY study_id ORDER BY round(avg(x), 12) DESC NULLS LAST, feature)::INT
           AS position
FROM rated
GROUP BY study_id, feature
