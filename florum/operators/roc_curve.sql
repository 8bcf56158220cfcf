-- One-vs-rest ROC points per run, class and distinct score on TEST rows.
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
running AS (
    SELECT *,
           sum(pos) OVER (PARTITION BY run_id, class_index ORDER BY score DESC) AS at_least_pos,
           sum(neg) OVER (PARTITION BY run_id, class_index ORDER BY score DESC) AS at_least_neg,
           sum(pos) OVER (PARTITION BY run_id, class_index) AS positives,
           sum(neg) OVER (PARTITION BY run_id, class_index) AS negatives
    FROM points)
SELECT run_id, CAST(class_index AS INTEGER) AS class_index, score AS threshold,
       at_least_neg / negatives AS fpr, at_least_pos / positives AS tpr
FROM running
WHERE positives > 0 AND negatives > 0
