-- Multinomial naive Bayes (smoothing 1) on min-max scaled TRAIN rows: log prior and log weights.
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
labelled AS (
    SELECT a.*, l.label FROM assigned a JOIN (
        SELECT class, row_number() OVER (ORDER BY count(*) DESC, class) - 1 AS label
        FROM usable GROUP BY class) l ON l.class = a.class),
bounds AS (
    SELECT min(sepal_length) AS a1, max(sepal_length) AS b1, min(sepal_width) AS a2,
           max(sepal_width) AS b2, min(petal_length) AS a3, max(petal_length) AS b3,
           min(petal_width) AS a4, max(petal_width) AS b4
    FROM usable),
scaled AS (
    SELECT label, class, dataset_type,
           CASE WHEN b1 > a1 THEN (sepal_length - a1) / (b1 - a1) ELSE 0.5 END AS x1,
           CASE WHEN b2 > a2 THEN (sepal_width - a2) / (b2 - a2) ELSE 0.5 END AS x2,
           CASE WHEN b3 > a3 THEN (petal_length - a3) / (b3 - a3) ELSE 0.5 END AS x3,
           CASE WHEN b4 > a4 THEN (petal_width - a4) / (b4 - a4) ELSE 0.5 END AS x4
    FROM labelled, bounds),
stats AS (
    SELECT label, class, count(*) AS n, sum(x1) AS s1, sum(x2) AS s2, sum(x3) AS s3, sum(x4) AS s4
    FROM scaled WHERE dataset_type = 'TRAIN' GROUP BY label, class)
SELECT CAST(label AS DOUBLE) AS label, class,
       ln((n + 1.0) / (sum(n) OVER () + count(*) OVER () * 1.0)) AS log_prior,
       ln((s1 + 1.0) / (s1 + s2 + s3 + s4 + 4.0)) AS w_sepal_length,
       ln((s2 + 1.0) / (s1 + s2 + s3 + s4 + 4.0)) AS w_sepal_width,
       ln((s3 + 1.0) / (s1 + s2 + s3 + s4 + 4.0)) AS w_petal_length,
       ln((s4 + 1.0) / (s1 + s2 + s3 + s4 + 4.0)) AS w_petal_width
FROM stats
