-- Good data lines of the uploads as typed rows (one per file and line number).
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM upload_lines),
fields AS (
    SELECT file_name, line_no,
           regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '^\s+|\s+$', '', 'g') AS stripped,
           list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
    FROM lines),
checked AS (
    SELECT *,
           len(f) = 8
           AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
           AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
           AND list_bool_and(list_transform(f[3:6], lambda x: x = '' OR regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')))
           AND regexp_full_match(f[8], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           AND try_strptime(f[8], '%Y-%m-%d %H:%M:%S') IS NOT NULL AS good
    FROM fields
    WHERE stripped <> ''
      AND stripped <> 'specimen_id,site_id,sepal_length,sepal_width,petal_length,petal_width,species,measured_at')
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS specimen_id, CAST(f[2] AS BIGINT) AS site_id,
       CAST(nullif(f[3], '') AS DOUBLE) AS sepal_length, CAST(nullif(f[4], '') AS DOUBLE) AS sepal_width,
       CAST(nullif(f[5], '') AS DOUBLE) AS petal_length, CAST(nullif(f[6], '') AS DOUBLE) AS petal_width,
       nullif(f[7], '') AS species, CAST(strptime(f[8], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS measured_at
FROM checked WHERE good
