-- Fitted preprocessing state: medians, means and deviations of imputed numerics, and category codes.
WITH m AS (LATEST_MANIFEST),
n AS (SELECT record_id, CASE WHEN regexp_full_match(trim(age, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(age, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS age, CASE WHEN regexp_full_match(trim(length_mm, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(length_mm, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS length_mm, CASE WHEN regexp_full_match(trim(width_mm, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(width_mm, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS width_mm, coalesce(location, 'missing') AS location, coalesce(gender, 'missing') AS gender, coalesce(fitzpatrick, 'missing') AS fitzpatrick, coalesce(ethnicity, 'missing') AS ethnicity, coalesce(race, 'missing') AS race, coalesce(impression_1, 'missing') AS impression_1, coalesce(impression_2, 'missing') AS impression_2, coalesce(impression_3, 'missing') AS impression_3 FROM m),
fit AS (SELECT * FROM n WHERE record_id IS NOT NULL AND record_id % 10 < 7),
med AS (SELECT median(age) AS age, median(length_mm) AS length_mm, median(width_mm) AS width_mm FROM fit),
imp AS (SELECT coalesce(fit.age, med.age) AS age, coalesce(fit.length_mm, med.length_mm) AS length_mm, coalesce(fit.width_mm, med.width_mm) AS width_mm FROM fit, med)
SELECT 'age' AS "column", 'median' AS kind, CAST(NULL AS VARCHAR) AS value, (SELECT age FROM med) AS number
UNION ALL SELECT 'age', 'mean', NULL, (SELECT avg(age) FROM imp)
UNION ALL SELECT 'age', 'std', NULL, (SELECT stddev_pop(age) FROM imp)
UNION ALL SELECT 'length_mm' AS "column", 'median' AS kind, CAST(NULL AS VARCHAR) AS value, (SELECT length_mm FROM med) AS number
UNION ALL SELECT 'length_mm', 'mean', NULL, (SELECT avg(length_mm) FROM imp)
UNION ALL SELECT 'length_mm', 'std', NULL, (SELECT stddev_pop(length_mm) FROM imp)
UNION ALL SELECT 'width_mm' AS "column", 'median' AS kind, CAST(NULL AS VARCHAR) AS value, (SELECT width_mm FROM med) AS number
UNION ALL SELECT 'width_mm', 'mean', NULL, (SELECT avg(width_mm) FROM imp)
UNION ALL SELECT 'width_mm', 'std', NULL, (SELECT stddev_pop(width_mm) FROM imp)
UNION ALL SELECT 'location', 'category', v, CAST(row_number() OVER (ORDER BY v) - 1 AS DOUBLE) FROM (SELECT DISTINCT location AS v FROM fit)
UNION ALL SELECT 'gender', 'category', v, CAST(row_number() OVER (ORDER BY v) - 1 AS DOUBLE) FROM (SELECT DISTINCT gender AS v FROM fit)
UNION ALL SELECT 'fitzpatrick', 'category', v, CAST(row_number() OVER (ORDER BY v) - 1 AS DOUBLE) FROM (SELECT DISTINCT fitzpatrick AS v FROM fit)
UNION ALL SELECT 'ethnicity', 'category', v, CAST(row_number() OVER (ORDER BY v) - 1 AS DOUBLE) FROM (SELECT DISTINCT ethnicity AS v FROM fit)
UNION ALL SELECT 'race', 'category', v, CAST(row_number() OVER (ORDER BY v) - 1 AS DOUBLE) FROM (SELECT DISTINCT race AS v FROM fit)
UNION ALL SELECT 'impression_1', 'category', v, CAST(row_number() OVER (ORDER BY v) - 1 AS DOUBLE) FROM (SELECT DISTINCT impression_1 AS v FROM fit)
UNION ALL SELECT 'impression_2', 'category', v, CAST(row_number() OVER (ORDER BY v) - 1 AS DOUBLE) FROM (SELECT DISTINCT impression_2 AS v FROM fit)
UNION ALL SELECT 'impression_3', 'category', v, CAST(row_number() OVER (ORDER BY v) - 1 AS DOUBLE) FROM (SELECT DISTINCT impression_3 AS v FROM fit)
