-- Row weight 0.7/n_c + 0.3/N of each labelled photo.
WITH m AS (LATEST_MANIFEST),
lab AS (
  SELECT *, CASE WHEN lower(trim(melanoma, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('yes', '1', 'true') THEN 1
                 WHEN lower(trim(melanoma, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('no', '0', 'false') THEN 0 END AS label
  FROM m
),
kept AS (SELECT * FROM lab WHERE record_id IS NOT NULL AND label IS NOT NULL),
c AS (SELECT label, count(*) AS n_c FROM kept GROUP BY label)
SELECT k.photo_id, k.label, 0.7 / c.n_c + 0.3 / (SELECT count(*) FROM kept) AS weight
FROM kept k JOIN c USING (label)
