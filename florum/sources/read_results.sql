-- Saved scored rows of the TEST split, all columns unchanged.
SELECT * FROM saved_predictions WHERE dataset_type = 'TEST'
