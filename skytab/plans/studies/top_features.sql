SELECT study_id, model,
       row_number() OVER (PARTITION BY study_id, model ORDER BY importance DESC, feature)::INT AS position,
       feature, importance
FROM (SELECT DISTINCT * FROM importance_log WHERE isfinite(importance))
QUALIFY position <= 20
