-- Exact one-vs-rest ROC area: for each positive, the negatives scored lower plus half the ties.
WITH test AS (SELECT run_id, label, probability FROM saved_predictions WHERE dataset_type = 'TEST'),
scores AS (
    SELECT run_id, label, unnest(range(len(probability))) AS class_index,
           unnest(probability) AS score
    FROM test),
points AS (
    SELECT run_id, class_index, score,
           sum(CASE WHEN label = class_index THEN 1 ELSE 0 END) AS pos,
           sum(CASE WHEN label = class_index THEN 0 ELSE 1 END) AS neg
    FROM scores GROUP BY run_id, class_index, score),
below AS (
    SELECT *,
           coalesce(sum(neg) OVER (PARTITION BY run_id, class_index ORDER BY score
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS neg_below
    FROM points)
SELECT run_id, CAST(class_index AS INTEGER) AS class_index,
       sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) AS auc
FROM below
GROUP BY run_id, class_index
HAVING sum(pos) > 0 AND sum(neg) > 0
