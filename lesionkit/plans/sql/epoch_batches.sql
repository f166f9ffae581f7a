-- Labelled photos in photo_id order, cut into batches of 16.
WITH m AS (LATEST_MANIFEST),
lab AS (
  SELECT *, CASE WHEN lower(trim(melanoma, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('yes', '1', 'true') THEN 1
                 WHEN lower(trim(melanoma, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('no', '0', 'false') THEN 0 END AS label
  FROM m
),
kept AS (SELECT * FROM lab WHERE record_id IS NOT NULL AND label IS NOT NULL),
r AS (SELECT photo_id, label, row_number() OVER (ORDER BY photo_id) - 1 AS r FROM kept)
SELECT photo_id, label, r // 16 AS batch, CAST(r % 16 AS INTEGER) AS slot FROM r
