-- TEST rows per run, true and predicted class; all K x K cells, zeros included.
WITH test AS (SELECT * FROM saved_predictions WHERE dataset_type = 'TEST'),
runs AS (SELECT run_id, max(len(probability)) AS k FROM test GROUP BY run_id),
labels AS (SELECT run_id, k, unnest(range(k)) AS label FROM runs),
cells AS (SELECT run_id, label, unnest(range(k)) AS prediction FROM labels),
counts AS (
    SELECT run_id, CAST(label AS BIGINT) AS label, CAST(prediction AS BIGINT) AS prediction,
           count(*) AS n
    FROM test GROUP BY ALL)
SELECT c.run_id, CAST(c.label AS INTEGER) AS label, CAST(c.prediction AS INTEGER) AS prediction,
       CAST(coalesce(n.n, 0) AS BIGINT) AS n
FROM cells c LEFT JOIN counts n
  ON n.run_id = c.run_id AND n.label = c.label AND n.prediction = c.prediction
