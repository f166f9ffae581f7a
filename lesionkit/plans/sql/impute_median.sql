-- Numeric metadata with nulls filled by fit-row medians.
WITH m AS (LATEST_MANIFEST),
n AS (
  SELECT photo_id, record_id, CASE WHEN regexp_full_match(trim(age, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(age, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS age, CASE WHEN regexp_full_match(trim(length_mm, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(length_mm, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS length_mm, CASE WHEN regexp_full_match(trim(width_mm, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(width_mm, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS width_mm FROM m
),
fit AS (SELECT * FROM n WHERE record_id IS NOT NULL AND record_id % 10 < 7),
med AS (SELECT median(age) AS age, median(length_mm) AS length_mm, median(width_mm) AS width_mm FROM fit),
imp AS (
  SELECT n.photo_id, n.record_id, coalesce(n.age, med.age) AS age, coalesce(n.length_mm, med.length_mm) AS length_mm,
         coalesce(n.width_mm, med.width_mm) AS width_mm
  FROM n, med
)
SELECT photo_id, age, length_mm, width_mm FROM imp
