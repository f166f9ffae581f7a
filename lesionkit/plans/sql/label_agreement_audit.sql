-- Per run, scored labels (clean view's) against the sheet's current mapped labels.
WITH m AS (LATEST_MANIFEST),
cur AS (
  SELECT photo_id, CASE WHEN lower(trim(melanoma, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('yes', '1', 'true') THEN 1
                        WHEN lower(trim(melanoma, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))) IN ('no', '0', 'false') THEN 0 END AS cur
  FROM m
),
st AS (
  SELECT run_id, photo_id, arg_min(true_label, "view") AS stored
  FROM (SELECT DISTINCT ON (run_id, photo_id, "view") * FROM view_scores) GROUP BY run_id, photo_id
)
SELECT run_id, count(*) AS photos,
       count(*) FILTER (WHERE cur IS NOT NULL AND cur = stored) AS agree,
       count(*) FILTER (WHERE cur IS NOT NULL AND cur <> stored) AS disagree,
       count(*) FILTER (WHERE cur IS NULL) AS unmapped
FROM st LEFT JOIN cur USING (photo_id) GROUP BY run_id
