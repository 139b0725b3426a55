WITH ballots AS (
    SELECT DISTINCT * FROM model_predictions WHERE predicted IN (0, 1, 2)
), majority AS (
    SELECT objid, predicted, count(*)::INT AS votes, (sum(count(*)) OVER (PARTITION BY objid))::INT AS n_models
    FROM ballots
    GROUP BY objid, predicted
    QUALIFY row_number() OVER (PARTITION BY objid ORDER BY count(*) DESC, predicted) = 1
), verdicts AS (
    SELECT model, ['GALAXY', 'QSO', 'STAR'][ballots.predicted + 1] = class AS model_right,
           ['GALAXY', 'QSO', 'STAR'][majority.predicted + 1] = class AS vote_right
    FROM ballots
    JOIN majority USING (objid)
    JOIN (SELECT DISTINCT objid, class FROM sky_objects WHERE class IN ('GALAXY', 'QSO', 'STAR')) USING (objid)
)
SELECT model, count(*) AS n, avg(model_right::INT) AS model_accuracy, avg(vote_right::INT) AS vote_accuracy,
       count(*) FILTER (vote_right > model_right) AS gained, count(*) FILTER (vote_right < model_right) AS lost
FROM verdicts
GROUP BY model
