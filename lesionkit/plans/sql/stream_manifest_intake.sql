-- Valid sheet rows, each (photo_id, exported_at) once, with the mapped label.
WITH d AS (SELECT DISTINCT ON (photo_id, exported_at) * FROM photo_manifest),
l AS (SELECT *, lower(trim(melanoma, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS t, trim(file_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS n FROM d)
SELECT photo_id, exported_at, record_id, CASE WHEN t IN ('yes', '1', 'true') THEN 1 ELSE 0 END AS label, file_name
FROM l WHERE record_id IS NOT NULL AND coalesce(n, '') <> '' AND t IN ('yes', '1', 'true', 'no', '0', 'false')
