-- TEST rows each run got wrong, with the probability of the wrong and of the true class.
SELECT run_id, model, specimen_id, species, label, prediction,
       probability[CAST(prediction AS INTEGER) + 1] AS confidence,
       probability[CAST(label AS INTEGER) + 1] AS true_probability
FROM saved_predictions
WHERE dataset_type = 'TEST' AND prediction <> label
