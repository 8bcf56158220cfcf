-- Measurements min-max scaled over all usable rows; 0.5 for a constant measurement.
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
    SELECT min(sepal_length) AS a1, max(sepal_length) AS b1, min(sepal_width) AS a2,
           max(sepal_width) AS b2, min(petal_length) AS a3, max(petal_length) AS b3,
           min(petal_width) AS a4, max(petal_width) AS b4
    FROM usable)
SELECT specimen_id, class,
       CASE WHEN b1 > a1 THEN (sepal_length - a1) / (b1 - a1) ELSE 0.5 END AS m_sepal_length,
       CASE WHEN b2 > a2 THEN (sepal_width - a2) / (b2 - a2) ELSE 0.5 END AS m_sepal_width,
       CASE WHEN b3 > a3 THEN (petal_length - a3) / (b3 - a3) ELSE 0.5 END AS m_petal_length,
       CASE WHEN b4 > a4 THEN (petal_width - a4) / (b4 - a4) ELSE 0.5 END AS m_petal_width
FROM usable, stats
