-- Mean binary cross-entropy of clean-view scores, no smoothing, unit weights.
WITH c AS (
  SELECT DISTINCT run_id, photo_id, true_label,
         CASE WHEN CAST(score AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf') THEN 0.5 ELSE score END AS score
  FROM view_scores WHERE "view" = 0
),
p AS (SELECT run_id, true_label AS t, least(greatest(score, 1e-7), 1 - 1e-7) AS p FROM c)
SELECT run_id, count(*) AS rows, avg(-(t * ln(p) + (1 - t) * ln(1 - p))) AS loss FROM p GROUP BY run_id
