-- Rows per split and class with their share of the split.
WITH names AS (
    SELECT lower(trim(name, ' ' || chr(9))) AS name_key, min(accepted_name) AS class
    FROM (SELECT accepted_name, unnest(list_concat([accepted_name], aliases)) AS name FROM taxa)
    WHERE lower(trim(name, ' ' || chr(9))) <> ''
    GROUP BY 1),
usable AS (
    SELECT s.specimen_id, s.species, n.class, s.sepal_length, s.sepal_width, s.petal_length,
           s.petal_width
    FROM specimens s JOIN names n ON lower(trim(s.species, ' ' || chr(9))) = n.name_key
    WHERE s.sepal_length IS NOT NULL AND s.sepal_width IS NOT NULL
      AND s.petal_length IS NOT NULL AND s.petal_width IS NOT NULL),
split AS (
    SELECT *,
           CASE WHEN ('0x' || substr(md5('split:42:' || CAST(specimen_id AS VARCHAR)), 1, 8))::BIGINT
                     % 10000 < 7000 THEN 'TRAIN' ELSE 'TEST' END AS dataset_type,
           ('0x' || substr(md5('fold:42:' || CAST(specimen_id AS VARCHAR)), 1, 8))::BIGINT % 3
               AS hashed_fold
    FROM usable),
assigned AS (
    SELECT * EXCLUDE (hashed_fold),
           CAST(CASE WHEN dataset_type = 'TRAIN' THEN hashed_fold END AS INTEGER) AS fold
    FROM split),
counts AS (SELECT dataset_type, class, count(*) AS n FROM assigned GROUP BY 1, 2)
SELECT dataset_type, class, CAST(n AS BIGINT) AS n,
       n / sum(n) OVER (PARTITION BY dataset_type) AS share
FROM counts
