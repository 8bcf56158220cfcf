-- Per-class count, mean, sample deviation, minimum and maximum of each measurement.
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
long AS (
    SELECT class, 'sepal_length' AS feature, sepal_length AS v FROM usable
    UNION ALL SELECT class, 'sepal_width', sepal_width FROM usable
    UNION ALL SELECT class, 'petal_length', petal_length FROM usable
    UNION ALL SELECT class, 'petal_width', petal_width FROM usable)
SELECT class, feature, CAST(count(*) AS BIGINT) AS n, avg(v) AS mean,
       CASE WHEN count(*) > 1 THEN stddev_samp(v) END AS stddev, min(v) AS min, max(v) AS max
FROM long GROUP BY class, feature
