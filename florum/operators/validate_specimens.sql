-- Every specimen row with its resolved class and the first rejection reason.
WITH names AS (
    SELECT lower(trim(name, ' ' || chr(9))) AS name_key, min(accepted_name) AS class
    FROM (SELECT accepted_name, unnest(list_concat([accepted_name], aliases)) AS name FROM taxa)
    WHERE lower(trim(name, ' ' || chr(9))) <> ''
    GROUP BY 1)
SELECT s.specimen_id, s.species, n.class,
       CASE WHEN s.species IS NULL OR trim(s.species, ' ' || chr(9)) = '' THEN 'no_species'
            WHEN n.class IS NULL THEN 'unknown_species'
            WHEN s.sepal_length IS NULL OR s.sepal_width IS NULL OR s.petal_length IS NULL
                 OR s.petal_width IS NULL THEN 'missing_measurement'
       END AS reason
FROM specimens s
LEFT JOIN names n ON lower(trim(s.species, ' ' || chr(9))) = n.name_key
