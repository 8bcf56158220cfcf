-- TEST rows of each run in ten bins of the predicted class's probability.
WITH test AS (
    SELECT run_id, model, probability[CAST(prediction AS INTEGER) + 1] AS confidence,
           CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END AS correct
    FROM saved_predictions WHERE dataset_type = 'TEST')
SELECT run_id, model, CAST(least(floor(confidence * 10), 9) AS INTEGER) AS bin,
       CAST(count(*) AS BIGINT) AS n, avg(confidence) AS mean_confidence, avg(correct) AS accuracy
FROM test GROUP BY ALL
