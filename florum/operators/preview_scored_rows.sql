-- The first 20 saved rows: run, TRAIN before TEST, then the values ascending.
WITH numbered AS (
    SELECT CAST(row_number() OVER (
               ORDER BY run_id, dataset_type DESC, specimen_id, sepal_length, sepal_width,
                        petal_length, petal_width, prediction, scored_at, probability)
               AS INTEGER) AS row_num,
           run_id, specimen_id, sepal_length, sepal_width, petal_length, petal_width, label,
           prediction, probability, dataset_type
    FROM saved_predictions)
SELECT * FROM numbered WHERE row_num <= 20
