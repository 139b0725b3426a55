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
)
SELECT study_id, model, setting_no, params, cv_mean, n_qualified FROM winners
