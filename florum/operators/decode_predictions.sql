-- Every saved row with the species its predicted index stands for in its own run.
WITH names AS (
    SELECT run_id, label, min(species) AS predicted_species
    FROM saved_predictions GROUP BY run_id, label)
SELECT s.run_id, s.specimen_id, s.dataset_type, s.species, n.predicted_species,
       n.predicted_species = s.species AS correct
FROM saved_predictions s
LEFT JOIN names n ON n.run_id = s.run_id AND n.label = s.prediction
