-- Distinct export rows with a record and a mappable label.
WITH d AS (SELECT DISTINCT * FROM photo_manifest),
l AS (SELECT *, lower(trim(melanoma, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) AS t FROM d)
SELECT photo_id, exported_at, record_id,
       CASE WHEN t IN ('yes', '1', 'true') THEN 1 ELSE 0 END AS label
FROM l WHERE record_id IS NOT NULL AND t IN ('yes', '1', 'true', 'no', '0', 'false')
