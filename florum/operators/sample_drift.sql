-- Per device and measurement: how far its samples are from the labelled specimens.
WITH names AS (
    SELECT lower(trim(accepted_name, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS name FROM taxa
    UNION
    SELECT lower(trim(alias, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) FROM (SELECT unnest(aliases) AS alias FROM taxa)
), training AS (
    UNPIVOT (
        SELECT sepal_length, sepal_width, petal_length, petal_width FROM specimens
        WHERE lower(trim(species, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN (SELECT name FROM names WHERE name <> '')
          AND sepal_length + sepal_width + petal_length + petal_width IS NOT NULL
    ) ON sepal_length, sepal_width, petal_length, petal_width INTO NAME measurement VALUE value
), samples AS (
    UNPIVOT (
        SELECT DISTINCT sample_id, device, sepal_length, sepal_width, petal_length, petal_width FROM field_samples
        WHERE sepal_length + sepal_width + petal_length + petal_width IS NOT NULL
    ) ON sepal_length, sepal_width, petal_length, petal_width INTO NAME measurement VALUE value
), points AS (
    SELECT measurement, value FROM training UNION SELECT measurement, value FROM samples
), trained AS (
    SELECT p.measurement, p.value, avg((t.value <= p.value)::INT) AS share
    FROM points p JOIN training t USING (measurement) GROUP BY ALL
), own AS (
    SELECT s.device, p.measurement, p.value, avg((s.value <= p.value)::INT) AS share
    FROM points p JOIN samples s USING (measurement) GROUP BY ALL
), distances AS (
    SELECT device, measurement, max(abs(o.share - t.share)) AS distance
    FROM own o JOIN trained t USING (measurement, value) GROUP BY ALL
)
SELECT device, measurement, count(*) AS samples, avg(value) AS sample_mean,
       (SELECT avg(t.value) FROM training t WHERE t.measurement = s.measurement) AS training_mean, any_value(distance) AS distance
FROM samples s JOIN distances USING (device, measurement)
GROUP BY device, measurement
