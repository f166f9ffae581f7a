-- Row counts of each defect check over the sheet exports.
WITH m AS (LATEST_MANIFEST),
r AS (RESOLVED_PATHS),
chk AS (
  SELECT count(*) FILTER (WHERE m.record_id IS NULL) AS null_record,
         count(*) FILTER (WHERE lower(trim(m.melanoma, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) NOT IN ('yes', '1', 'true', 'no', '0', 'false') OR m.melanoma IS NULL) AS bad_label,
         count(*) FILTER (WHERE coalesce(trim(m.file_name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') = '') AS no_file_name,
         count(*) FILTER (WHERE m.age IS NOT NULL AND NOT regexp_full_match(trim(m.age, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS bad_age,
         count(*) FILTER (WHERE m.length_mm IS NOT NULL AND NOT regexp_full_match(trim(m.length_mm, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS bad_length,
         count(*) FILTER (WHERE m.width_mm IS NOT NULL AND NOT regexp_full_match(trim(m.width_mm, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS bad_width,
         count(*) FILTER (WHERE r.image_path IS NULL) AS missing_file
  FROM m JOIN r USING (photo_id)
)
SELECT 'repeated_rows' AS "check", (SELECT count(*) FROM photo_manifest) - (SELECT count(*) FROM (SELECT DISTINCT * FROM photo_manifest)) AS rows
UNION ALL SELECT 'revised_photos', (SELECT count(*) FROM (SELECT photo_id FROM photo_manifest GROUP BY photo_id HAVING count(DISTINCT exported_at) > 1))
UNION ALL SELECT 'null_record', null_record FROM chk
UNION ALL SELECT 'bad_label', bad_label FROM chk
UNION ALL SELECT 'no_file_name', no_file_name FROM chk
UNION ALL SELECT 'bad_age', bad_age FROM chk
UNION ALL SELECT 'bad_length', bad_length FROM chk
UNION ALL SELECT 'bad_width', bad_width FROM chk
UNION ALL SELECT 'missing_file', missing_file FROM chk
