-- Measurements standardised with mean and sample deviation over all usable rows.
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
stats AS (
    SELECT avg(sepal_length) AS m1, stddev_samp(sepal_length) AS s1,
           avg(sepal_width) AS m2, stddev_samp(sepal_width) AS s2,
           avg(petal_length) AS m3, stddev_samp(petal_length) AS s3,
           avg(petal_width) AS m4, stddev_samp(petal_width) AS s4
    FROM usable)
SELECT specimen_id, class,
       CASE WHEN s1 > 0 THEN (sepal_length - m1) / s1 ELSE 0 END AS z_sepal_length,
       CASE WHEN s2 > 0 THEN (sepal_width - m2) / s2 ELSE 0 END AS z_sepal_width,
       CASE WHEN s3 > 0 THEN (petal_length - m3) / s3 ELSE 0 END AS z_petal_length,
       CASE WHEN s4 > 0 THEN (petal_width - m4) / s4 ELSE 0 END AS z_petal_width
FROM usable, stats
