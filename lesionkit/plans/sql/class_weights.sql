-- Balanced and sum-to-K class weights of the labelled photos.
WITH m AS (LATEST_MANIFEST),
lab AS (
  SELECT *, CASE WHEN lower(trim(melanoma, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('yes', '1', 'true') THEN 1
                 WHEN lower(trim(melanoma, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('no', '0', 'false') THEN 0 END AS label
  FROM m
),
kept AS (SELECT * FROM lab WHERE record_id IS NOT NULL AND label IS NOT NULL),
c AS (SELECT label, count(*) AS rows FROM kept GROUP BY label)
SELECT label, rows, sum(rows) OVER () / (count(*) OVER () * rows) AS balanced,
       (1.0 / rows) / sum(1.0 / rows) OVER () * count(*) OVER () AS sum_to_k
FROM c
