-- Rows and class shares per cleaning stage.
WITH lab AS (
  SELECT *, CASE WHEN lower(trim(melanoma, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('yes', '1', 'true') THEN 1
                 WHEN lower(trim(melanoma, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('no', '0', 'false') THEN 0 END AS label
  FROM photo_manifest
),
latest AS (SELECT * FROM lab QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY exported_at DESC) = 1),
stages AS (
  SELECT 'raw' AS stage, label FROM lab
  UNION ALL SELECT 'distinct', label FROM (SELECT DISTINCT * FROM lab)
  UNION ALL SELECT 'latest', label FROM latest
  UNION ALL SELECT 'labelled', label FROM latest WHERE record_id IS NOT NULL AND label IS NOT NULL
)
SELECT stage, label, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY stage) AS share
FROM stages GROUP BY stage, label
