WITH epochs AS (
    SELECT DISTINCT study_id, model, epoch,
           if(isfinite(COLUMNS('loss|accuracy')), COLUMNS('loss|accuracy'), NULL)
    FROM epoch_log
), watched AS (
    SELECT *, if(count(val_loss) OVER (PARTITION BY study_id, model) > 0, 'val_loss', 'loss') AS monitored,
           if(monitored = 'loss', loss, val_loss) AS watched_loss
    FROM epochs
)
SELECT study_id, model, count(*)::INT AS epochs_logged, max(epoch) AS last_epoch,
       last(loss ORDER BY epoch) AS final_loss, last(accuracy ORDER BY epoch) AS final_accuracy,
       last(val_accuracy ORDER BY epoch) AS final_val_accuracy, monitored, min(watched_loss) AS best_loss,
       first(epoch ORDER BY watched_loss, epoch) FILTER (watched_loss IS NOT NULL) AS best_epoch
FROM watched
GROUP BY study_id, model, monitored
