WITH counted AS (
    SELECT DISTINCT * FROM model_predictions WHERE actual IN (0, 1, 2) AND predicted IN (0, 1, 2)
), cells AS (
    SELECT model, cell // 3 AS truth, cell % 3 AS choice, count(*) FILTER (3 * actual + predicted = cell) AS n
    FROM (SELECT *, unnest(range(9)) AS cell FROM counted)
    GROUP BY model, cell
)
SELECT model, ['GALAXY', 'QSO', 'STAR'][truth + 1] AS actual_class,
       ['GALAXY', 'QSO', 'STAR'][choice + 1] AS predicted_class, n
FROM cells
