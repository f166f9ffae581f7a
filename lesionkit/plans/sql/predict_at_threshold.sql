-- Clean-view predictions at score >= 0.5.
WITH c AS (
  SELECT DISTINCT run_id, photo_id, true_label,
         CASE WHEN CAST(score AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf') THEN 0.5 ELSE score END AS score
  FROM view_scores WHERE "view" = 0
)
SELECT run_id, photo_id, true_label, score, CAST(score >= 0.5 AS INTEGER) AS pred FROM c
