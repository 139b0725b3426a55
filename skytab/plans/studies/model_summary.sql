WITH trials AS (
    SELECT DISTINCT * FROM search_trials
), winners AS (
    SELECT study_id, model, setting_no, params, avg(score) AS cv_mean, stddev_pop(score) AS cv_std,
           min(score) AS cv_min, max(score) AS cv_max, (count(*) OVER search)::INT AS n_qualified
    FROM trials
    WHERE fold BETWEEN 0 AND 4 AND isfinite(score)
    GROUP BY study_id, model, setting_no, params
    HAVING count(*) = 5
    WINDOW search AS (PARTITION BY study_id, model)
    QUALIFY row_number() OVER (search ORDER BY round(avg(score), 9) DESC, setting_no) = 1
), searches AS (
    SELECT study_id, model, count(DISTINCT setting_no) > 1 AS tuned,
           coalesce(sum(fit_seconds) FILTER (isfinite(fit_seconds)), 0) AS total_seconds
    FROM trials GROUP BY ALL
), summaries AS (
    SELECT searches.*, coalesce(COLUMNS('^cv_'), 0) FROM searches LEFT JOIN winners USING (study_id, model)
)
SELECT study_id, model, cv_mean, cv_std, cv_min, cv_max, cv_mean - cv_std AS cv_low, cv_mean + cv_std AS cv_high,
       tuned,
       EXISTS (FROM importance_log AS log WHERE log.study_id = summaries.study_id AND log.model = summaries.model)
           AS has_importances,
       total_seconds,
       row_number() OVER (PARTITION BY study_id ORDER BY round(cv_mean, 9) DESC, model)::INT AS position
FROM summaries
