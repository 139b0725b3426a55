WITH ballots AS (
    SELECT DISTINCT * FROM model_predictions WHERE predicted IN (0, 1, 2)
), majority AS (
    SELECT objid, predicted, count(*)::INT AS votes, (sum(count(*)) OVER (PARTITION BY objid))::INT AS n_models
    FROM ballots
    GROUP BY objid, predicted
    QUALIFY row_number() OVER (PARTITION BY objid ORDER BY count(*) DESC, predicted) = 1
)
SELECT * FROM majority
