-- Parsed numeric metadata of current rows; distance never parses and is left out.
WITH m AS (LATEST_MANIFEST)
SELECT photo_id, CASE WHEN regexp_full_match(trim(age, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(age, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS age, CASE WHEN regexp_full_match(trim(length_mm, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(length_mm, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS length_mm, CASE WHEN regexp_full_match(trim(width_mm, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(width_mm, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS width_mm FROM m
