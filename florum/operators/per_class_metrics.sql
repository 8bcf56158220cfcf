-- Per-class support, predicted count, precision, recall and F1 of every run on TEST rows.
WITH test AS (
    SELECT run_id, CAST(label AS INTEGER) AS label, CAST(prediction AS INTEGER) AS prediction
    FROM saved_predictions WHERE dataset_type = 'TEST'),
truth AS (
    SELECT run_id, label AS k, count(*) AS support,
           sum(CASE WHEN label = prediction THEN 1 ELSE 0 END) AS tp
    FROM test GROUP BY run_id, label),
predicted AS (SELECT run_id, prediction AS k, count(*) AS predicted FROM test GROUP BY run_id, prediction),
merged AS (
    SELECT coalesce(t.run_id, p.run_id) AS run_id, coalesce(t.k, p.k) AS class_index,
           coalesce(t.support, 0) AS support, coalesce(p.predicted, 0) AS predicted,
           coalesce(t.tp, 0) AS tp
    FROM truth t FULL OUTER JOIN predicted p ON p.run_id = t.run_id AND p.k = t.k),
rates AS (
    SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS prec,
              CASE WHEN support > 0 THEN tp / support ELSE 0 END AS rec
    FROM merged)
SELECT run_id, CAST(class_index AS INTEGER) AS class_index, CAST(support AS BIGINT) AS support,
       CAST(predicted AS BIGINT) AS predicted, prec AS "precision", rec AS recall,
       CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END AS f1
FROM rates
