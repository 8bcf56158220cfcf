-- TRAIN accuracy minus TEST accuracy for every run with both splits.
WITH per_run AS (
    SELECT run_id, min(model) AS model,
           avg(CASE WHEN dataset_type = 'TRAIN' THEN (prediction = label)::INTEGER END) AS train_accuracy,
           avg(CASE WHEN dataset_type = 'TEST' THEN (prediction = label)::INTEGER END) AS test_accuracy
    FROM saved_predictions GROUP BY run_id)
SELECT run_id, model, train_accuracy, test_accuracy, train_accuracy - test_accuracy AS gap
FROM per_run
WHERE train_accuracy IS NOT NULL AND test_accuracy IS NOT NULL
